import pytest
from pyspark.sql import functions as F

from shopflow.operators import profiling as ops
from shopflow.plans import profiling as prof
from tests.oracle import assert_same_rows, duck

CASES = {
    "null_findings": (prof.null_findings, prof.NULL_FINDINGS_SQL),
    "duplicate_keys": (prof.duplicate_keys, prof.DUPLICATE_KEYS_SQL),
    "stacked_null_rates": (prof.stacked_null_rates, prof.STACKED_NULL_RATES_SQL),
    "value_counts": (prof.value_counts, prof.VALUE_COUNTS_SQL),
    "box_stats": (prof.box_stats, prof.BOX_STATS_SQL),
    "describe_features": (prof.describe_features, prof.DESCRIBE_FEATURES_SQL),
    "segment_order_value": (prof.segment_order_value, prof.SEGMENT_ORDER_VALUE_SQL),
    "top_return_categories": (prof.top_return_categories, prof.TOP_RETURN_CATEGORIES_SQL),
    "repeat_correlation": (prof.repeat_correlation, prof.REPEAT_CORRELATION_SQL),
    "promo_comparison": (prof.promo_comparison, prof.PROMO_COMPARISON_SQL),
    "script_language": (prof.script_language, prof.SCRIPT_LANGUAGE_SQL),
    "word_frequencies": (prof.word_frequencies, prof.WORD_FREQUENCIES_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_money_histogram_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    out = prof.histogram(spark, root)
    money = out.filter(~F.col("measure").startswith("image"))
    assert assert_same_rows(money, duck(root), prof.MONEY_HISTOGRAM_SQL) == 130
    assert out.filter(F.col("measure").startswith("image")).count() == 40


def test_overview_and_profile_cover_every_table(spark, sf001):
    over = {r["table_name"]: (r["rows"], r["columns"]) for r in prof.table_overview(spark, sf001).collect()}
    con = duck(sf001)
    for t, (rows, cols) in over.items():
        assert rows == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        assert cols == len(con.execute(f"SELECT * FROM {t} LIMIT 0").description)
    prof_rows = prof.column_profile(spark, sf001)
    got = {(r["table_name"], r["column_name"]): r for r in prof_rows.collect()}
    assert len(got) == sum(c for _, c in over.values())
    r = got[("customers", "city")]
    want = con.execute("SELECT round(100.0 * count_if(city IS NULL) / count(*), 1), count(DISTINCT city) "
                       "FROM customers").fetchone()
    assert (r["null_pct"], r["distinct_values"]) == (pytest.approx(want[0]), want[1])
    assert got[("clickstream", "_ingest_ts")]["data_type"] == "timestamp"


def test_histogram_constant_and_edges(spark):
    vals = spark.createDataFrame([("x", 3.0), ("x", 3.0), ("x", 3.0)], "measure string, value double")
    rows = ops.histogram(vals, {"x": 10}).orderBy("bin").collect()
    assert rows[0]["lower"] == pytest.approx(2.5) and rows[-1]["upper"] == pytest.approx(3.5)
    assert [r["count"] for r in rows] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]


def test_box_stats_empty(spark):
    empty = spark.createDataFrame([], "stock_qty long")
    row = ops.box_stats(empty, "stock_qty").first()
    assert all(v is None for v in row)


def test_image_summary_counts(spark, sf001):
    s = prof.image_summary(spark, sf001).first()
    assert s["valid_count"] + s["corrupt_count"] == 10


def test_equal_amounts_have_no_correlation(spark):
    from shopflow.operators.profiling import repeat_correlation

    orders = spark.createDataFrame([("a", 33.33), ("a", 33.33), ("b", 33.33)], "customer_id string, total_amount double")
    assert repeat_correlation(orders).first().correlation is None


def test_column_profile_tells_long_values_apart(spark):
    # made-up values that differ at their ends only
    texts = ["", "a" * 16, "a" * 17, "a" * 5000 + "b", "a" * 5000 + "c", "a" * 5000 + "c", None]
    table = spark.createDataFrame([(t, None if t is None else t.encode(), i % 2) for i, t in enumerate(texts)], "text string, data binary, n int")
    found = {r.column_name: (r.null_pct, r.distinct_values) for r in ops.column_profile({"t": table}).collect()}
    assert found == {"text": (14.3, 5), "data": (14.3, 5), "n": (0.0, 2)}
