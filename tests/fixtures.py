"""Small hand-written tables covering every wording branch and NULL case.

All names, numbers and policies here are made up for the tests."""

import datetime as d

from letterflow.sources.tables import CLAIMS, COVERAGE_LINES, LETTER_REQUESTS, VEHICLES

TS = d.datetime(2024, 12, 1, 9, 0)

CLAIM_ROWS = [
    (1, "CLM-1", "P1", d.date(2024, 1, 5), "Insured A", TS),
    (2, "CLM-2", "P2", d.date(2024, 2, 29), "Insured B", TS),
    (3, "CLM-3", "P3", d.date(2024, 3, 10), "Insured C", TS),
    (4, "CLM-4", "P1", d.date(2024, 4, 1), "Insured A", TS),
    (5, "CLM-5", "P5", d.date(2024, 5, 20), "Insured E", TS),
    (6, "CLM-6", "P6", None, "Insured F", TS),
    (7, "CLM-7", "P7", d.date(2024, 7, 4), None, TS),
    (8, "CLM-8", "P8", d.date(2024, 8, 15), "Insured H", TS),
    (9, "CLM-9", None, d.date(2024, 9, 30), "Insured I", TS),
]

VEHICLE_ROWS = [
    (1, "V1", 2020, "Acme", "Sedan"),
    (1, "V9", 2018, "Acme", "Van"),
    (2, "V2", 2021, "Bolt", "Truck"),
    (3, "V3", 2019, None, "Coupe"),
    (5, "V5", 2022, "Acme", "Wagon"),
    (6, "V6", 2017, "Bolt", "Sedan"),
    (7, None, 2016, "Acme", "Sedan"),
    (8, "V8", 2015, "Bolt", "Van"),
    (9, "V1", 2020, "Acme", "Sedan"),
    (99, "V1", 2020, "Acme", "Sedan"),
]

COVERAGE_ROWS = [
    ("P1", "V1", "BI", 15000, 30000, None, None, "CA"),
    ("P1", "V1", "PD", None, None, 5000, None, "CA"),
    ("P1", "V1", "COMP", None, None, None, 250, "CA"),
    ("P1", "V1", "COLL", None, None, None, 500, "CA"),
    ("P2", "V2", "BI", 30000, 60000, None, None, "TX"),
    ("P2", "V2", "PD", None, None, 25000, None, "TX"),
    ("P2", "V2", "COMP", None, None, None, 100, "TX"),
    ("P2", "V2", "COLL", None, None, None, 1000, "TX"),
    ("P3", "V3", "BI", 25000, 100000, None, None, "NY"),
    ("P3", "V3", "BI", 50000, 75000, None, None, "NY"),
    ("P3", "V3", "PD", 99999, None, 10000, None, "NY"),
    ("P3", "V3", "COLL", None, None, None, 500, "NY"),
    ("P5", "V5", "COMP", None, None, None, 0, "CA"),
    ("P6", "V6", "BI", 10000, 20000, None, None, "CA"),
    ("P6", "V6", "UM", 1, 2, 3, 4, "TX"),
    ("P7", None, "BI", 10000, 20000, None, None, "CA"),
    ("P8", "V8", "BI", 10000, 20000, None, None, "ca"),
]

REASON = "Denial due to policy terms and coverage limitations."

# (ClaimNumber, Vehicle, amounts, CoverageDescription) expected per output row.
EXPECTED = [
    ("CLM-1", "2020 Acme Sedan", (15000, 30000, 5000, 250, 500),
     "Bodily injury liability of $15000 per person / $30000 per accident, property damage "
     "liability of $5000, comprehensive deductible $250, collision deductible $500"),
    ("CLM-1", "2018 Acme Van", (None,) * 5, "Coverage limits: BI /, PD "),
    ("CLM-2", "2021 Bolt Truck", (30000, 60000, 25000, 100, 1000),
     "Liability coverage of $30000/60000, property damage $25000, collision deductible $1000"),
    ("CLM-3", "2019  Coupe", (50000, 100000, 10000, None, 500),
     "Coverage limits: BI 50000/100000, PD 10000"),
    ("CLM-4", "  ", (None,) * 5, "Coverage limits: BI /, PD "),
    ("CLM-5", "2022 Acme Wagon", (None, None, None, 0, None),
     "Bodily injury liability of $ per person / $ per accident, property damage liability "
     "of $, comprehensive deductible $0"),
    ("CLM-6", "2017 Bolt Sedan", (10000, 20000, None, None, None),
     "Liability coverage of $10000/20000, property damage $"),
    ("CLM-7", "2016 Acme Sedan", (None,) * 5, "Coverage limits: BI /, PD "),
    ("CLM-8", "2015 Bolt Van", (10000, 20000, None, None, None),
     "Coverage limits: BI 10000/20000, PD "),
    ("CLM-9", "2020 Acme Sedan", (None,) * 5, "Coverage limits: BI /, PD "),
]


def frames(spark):
    return (spark.createDataFrame(CLAIM_ROWS, CLAIMS),
            spark.createDataFrame(VEHICLE_ROWS, VEHICLES),
            spark.createDataFrame(COVERAGE_ROWS, COVERAGE_LINES))


def requests(spark, rows):
    return spark.createDataFrame(rows, LETTER_REQUESTS)
