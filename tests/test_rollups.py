"""Merged rollups hold what the single ones hold, and few are read."""

from pyspark.sql import functions as F

from cabflow.streaming import rollups as R


def test_levels(spark, scratch, monkeypatch):
    monkeypatch.setattr(R, "FAN", 3)
    path = f"{scratch}/counts"
    expected = 0
    for trigger in range(20):
        for stream in ("a", "b")[: 1 + (trigger < 4)]:
            if trigger != 7:  # a trigger that stored nothing
                for _ in range(2 if trigger == 8 else 1):  # one that came again
                    spark.createDataFrame([(1.0, 2.0, trigger)], R.LOCATIONS).coalesce(1).write.mode("overwrite").parquet(f"{path}/0/{stream}-{trigger:012d}")
                    R.merge_level(spark, path, stream, trigger, R.LOCATIONS, R.merged_locations)
                expected += trigger
            else:
                R.merge_level(spark, path, stream, trigger, R.LOCATIONS, R.merged_locations)
    spark.createDataFrame([(1.0, 2.0, 1000)], R.LOCATIONS).write.parquet(f"{path}/0/a-{3:012d}-replayed")
    assert R.read_rollups(spark, path, R.LOCATIONS).agg(F.sum("trip_count")).first()[0] == expected + 1000
    # 20 triggers of a: two of nine and two single ones; 4 of b: one of three and a single one; the replayed load.
    assert len(R.largest(spark, path)) == 4 + 2 + 1
    assert R.read_rollups(spark, f"{scratch}/none", R.SUMS).count() == 0
