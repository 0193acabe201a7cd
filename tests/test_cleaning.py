import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.functions import cleaning as C
from shopflow.operators import quality


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case(spark):
    got = _one(spark, ["o'neil mary-jane", "JOHN SMITH MD", "mcdonald 3rd", None], C.title_case)
    assert got == ["O'Neil Mary-Jane", "John Smith Md", "Mcdonald 3Rd", None]


def test_mixed_dates(spark):
    got = _one(spark, ["5-4-2024", "2024-4-5", "4/5/2024", "31-02-2024", "2024-04-05 10:00:00", "", " 05-04-2024 "],
               C.parse_mixed_date)
    d = dt.date(2024, 4, 5)
    assert got == [d, d, d, None, None, None, d]


def test_hash_status_amounts_and_numbers(spark):
    assert _one(spark, ["a@example.com", None], lambda c: F.sha2(c, 256)) == [
        "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a", None]
    assert _one(spark, ["Canceled", "Cancelled", None, " placed"], C.canonical_status) == [
        "CANCELLED", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert _one(spark, ["1,234.56", "Rs.12", "", "N/A"], lambda c: C.parse_amount(c, ",")) == [
        1234.56, None, None, None]
    assert _one(spark, ["Rs.1200.5", "Rs.1,200"], lambda c: C.parse_amount(c, "Rs.")) == [1200.5, None]
    assert _one(spark, ["2.9", "-2.9", "x", "1e2"], lambda c: C.whole_number(c.try_cast("double"), 0)) == [
        2, -2, 0, 100]


def test_text_and_timestamps(spark):
    got = _one(spark, ["<b>a</b> <br/> b &amp; c", " padded\t"], lambda c: C.strip_ws(C.strip_tags(c)))
    assert got == ["a  b &amp; c", "padded"]
    stamps = _one(spark, ["1704067200", "2024-01-01T00:00:00", "1000000000", "NaT", "2024-01-01 10:00:00.5"],
                  C.unify_timestamp)
    assert stamps == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), None, None,
                      dt.datetime(2024, 1, 1, 10, 0, 0, 500000)]


@pytest.mark.parametrize("bronze,silver,nulls,passed,ratio", [
    (35_000, 5_000, 0, False, 0.1429),
    (70_000, 70_000, 0, True, 1.0),
    (10, 8, 0, True, 0.8),
    (0, 0, 0, False, 0.0),
    (10, 10, 1, False, 1.0),
])
def test_quality_gate_cases(bronze, silver, nulls, passed, ratio):
    r = quality.gate_figures("customers", "customer_id", bronze, silver, nulls, dt.datetime(2025, 1, 6))
    assert r["passed"] is passed and r["row_ratio"] == pytest.approx(ratio)
    if not passed and nulls:
        assert r["issues"][0] == "CRITICAL: customer_id has 1 nulls"
    if bronze == 35_000:
        assert r["issues"] == ["CRITICAL: row count 5000 is only 14.3% of bronze 35000"]


def test_amounts_that_are_not_decimals_are_null(spark):
    from shopflow.functions.cleaning import parse_amount

    # Made-up amounts: two numbers, then texts that a plain cast would also read.
    rows = spark.createDataFrame([("1,234.50",), (" -.5 ",), ("12d",), ("0x1p3",), ("Infinity",), ("NaN",), ("",)], "v string")
    assert [r[0] for r in rows.select(parse_amount("v", ",")).collect()] == [1234.5, -0.5] + [None] * 5
