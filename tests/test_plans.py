"""Physical plans: pruning, bounded top-k, partition pruning, no Python evaluation."""

import os

from cabflow.operators import analytics as A
from cabflow.operators import clean, gate
from cabflow.sinks import table as sink
from cabflow.sources.payloads import decode_payloads


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_only_three_columns(spark, tables):
    store = spark.read.parquet(os.path.join(tables, "trip_store.parquet"))
    plan = plan_of(A.summary_stats(store))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<passenger_count:int,trip_distance:double,total_amount:double>"


def test_top_locations_is_a_bounded_top_k(spark, tables):
    store = spark.read.parquet(os.path.join(tables, "trip_store.parquet"))
    plan = plan_of(A.top_pickup_locations(store, 10))
    assert "TakeOrderedAndProject" in plan
    assert plan.split("ReadSchema: ")[1].split("\n")[0] == "struct<pickup_longitude:double,pickup_latitude:double>"


def test_date_range_prunes_day_partitions(spark, tables, scratch):
    path = f"{scratch}/t"
    store = sink.read_trips(spark, os.path.join(tables, "trip_store.parquet"))
    sink.write_trips(store, path, "overwrite", ["pickup_year", "pickup_month", "pickup_day"])
    ranged = A.summary_for_date_range(sink.read_trips(spark, path), "2024-01-02", "2024-01-03")
    plan = plan_of(ranged)
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "pickup_year" in filters and "pickup_day" in filters


def test_gate_and_cleaner_stay_in_the_jvm(spark, tables):
    payloads = spark.read.parquet(os.path.join(tables, "trip_payloads.parquet"))
    for df in (gate.accepted_trips(payloads), gate.reject_report(payloads),
               clean.clean_trips(decode_payloads(payloads), keep=("seq",))):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan
