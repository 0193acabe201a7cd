from shopflow.plans import serving
from tests.oracle import assert_same_rows, duck


def test_register_views_counts_match_sql(spark, sf001, tmp_path):
    out = serving.register_views(spark, sf001, str(tmp_path / "lake"))
    assert assert_same_rows(out, duck(sf001), serving.REGISTER_VIEWS_SQL) == 15
    assert spark.sql("SELECT count(*) FROM dashboard_executive").first()[0] > 0
