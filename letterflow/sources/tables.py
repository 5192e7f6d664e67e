"""Declared schemas of the claim-system extracts and readers that enforce them.

Each extract is stored as ``<tables_dir>/<name>.parquet``.  Reading always goes
through the declared schema, so Parquet column pruning and filter pushdown work
and a changed upstream type is caught instead of silently coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLAIMS = T.StructType([
    T.StructField("ClaimID", T.LongType()),
    T.StructField("ClaimNumber", T.StringType()),
    T.StructField("PolicyNumber", T.StringType()),
    T.StructField("LossDate", T.DateType()),
    T.StructField("InsuredName", T.StringType()),
    T.StructField("ReportedAt", T.TimestampNTZType()),
])

VEHICLES = T.StructType([
    T.StructField("ClaimID", T.LongType()),
    T.StructField("VIN", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Make", T.StringType()),
    T.StructField("Model", T.StringType()),
])

COVERAGE_LINES = T.StructType([
    T.StructField("PolicyNumber", T.StringType()),
    T.StructField("VIN", T.StringType()),
    T.StructField("CoverageType", T.StringType()),
    T.StructField("Limit1", T.LongType()),
    T.StructField("Limit2", T.LongType()),
    T.StructField("Limit3", T.LongType()),
    T.StructField("Deductible", T.LongType()),
    T.StructField("State", T.StringType()),
])

COVERAGE_TERMS = T.StructType([
    *COVERAGE_LINES.fields,
    T.StructField("EffectiveDate", T.DateType()),
    T.StructField("ExpiryDate", T.DateType()),
])

CLAIM_ADJUSTERS = T.StructType([
    T.StructField("ClaimNumber", T.StringType()),
    T.StructField("AdjusterName", T.StringType()),
    T.StructField("AdjusterContact", T.StringType()),
    T.StructField("AssignedAt", T.TimestampNTZType()),
])

LETTER_REQUESTS = T.StructType([
    T.StructField("RequestID", T.LongType()),
    T.StructField("ClaimNumber", T.StringType()),
    T.StructField("LetterType", T.StringType()),
    T.StructField("RequestedAt", T.TimestampNTZType()),
])

LETTER_TEMPLATES = T.StructType([
    T.StructField("LetterType", T.StringType()),
    T.StructField("Template", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "claims": CLAIMS,
    "vehicles": VEHICLES,
    "coverage_lines": COVERAGE_LINES,
    "coverage_terms": COVERAGE_TERMS,
    "claim_adjusters": CLAIM_ADJUSTERS,
    "letter_requests": LETTER_REQUESTS,
    "letter_templates": LETTER_TEMPLATES,
}


class SchemaMismatchError(ValueError):
    """The stored extract does not carry a declared column with its declared type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless every declared column is present with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str,
               verify: bool = False) -> DataFrame:
    """Read one extract with its declared schema.

    With ``verify=True`` the files' own schema (taken from Parquet footers, no
    data is read) is compared with the declaration first and a mismatch fails
    the job before any row is processed.
    """
    path = table_path(tables_dir, name)
    declared = SCHEMAS[name]
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessors for the extracts of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, verify: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.verify = verify

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name, self.verify)
