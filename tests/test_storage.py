import datetime as dt

from shopflow.sources import storage

RUN = dt.datetime(2025, 1, 6, 2, 0, 11)


def test_empty_snapshots_replace_and_read_back(spark, tmp_path):
    rows = spark.range(3)
    snap, day = str(tmp_path / "snap"), dt.date(2025, 1, 6)
    storage.write_snapshot(rows.filter("false"), snap, day)
    assert storage.read_snapshot(spark, snap).count() == 0
    storage.write_snapshot(rows, snap, day)
    storage.write_snapshot(rows.filter("false"), snap, day)
    assert storage.read_snapshot(spark, snap, day).count() == 0
