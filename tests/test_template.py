"""Template filling: single pass, unknown placeholders kept, NULL as empty."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from letterflow.operators import template as tpl


def fill_one(spark, template, values: dict):
    names = list(values)
    schema = ", ".join(f"{n} string" for n in names) + ", t string"
    df = spark.createDataFrame([tuple(values.values()) + (template,)], schema)
    return df.select(tpl.fill(tpl.tokenize(F.col("t")), names).alias("o")).first()[0]


def test_values_are_not_scanned_again(spark):
    out = fill_one(spark, "Dear {Name}, re {Vehicle}: ${Amount}\n{AdjusterName} {",
                   {"Name": "{Vehicle} $1", "Vehicle": "2020 {X}", "Amount": None})
    assert out == "Dear {Vehicle} $1, re 2020 {X}: $\n{AdjusterName} {"


def test_null_template_gives_null(spark):
    df = spark.createDataFrame([("a", None)], "Name string, t string")
    assert df.select(tpl.fill(tpl.tokenize(F.col("t")), ["Name"])).first()[0] is None


def test_placeholders(spark):
    df = spark.createDataFrame([("{A}{A} {b_1} {not one} {Ünï}",)], "t string")
    assert df.select(tpl.placeholders(F.col("t"))).first()[0] == ["A", "A", "b_1", "Ünï"]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab{}_ $\n1é")), max_size=40))
def test_tokens_rebuild_the_template(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.array_join(tpl.tokenize(F.col("t")), "")).first()[0] == text
