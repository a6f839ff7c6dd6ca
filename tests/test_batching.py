"""Count windows and distributed positions, checked against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from cabflow.operators.batching import count_batches
from cabflow.operators.ordering import with_positions


def brute_force(seqs, size):
    ordered = sorted(seqs)
    full = (len(ordered) // size) * size
    return {s: ((r // size), r >= full) for r, s in enumerate(ordered)}


@pytest.mark.parametrize("n,size,parts", [(0, 200, 1), (199, 200, 2), (200, 200, 3), (401, 200, 4), (1000, 7, 5)])
def test_count_batches_matches_brute_force(spark, n, size, parts):
    rng = random.Random(n)
    seqs = rng.sample(range(10 * n + 10), n)  # unique, with gaps, shuffled
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(parts)
    got = {r.seq: (r.batch_id, r.pending) for r in count_batches(df, size).collect()}
    assert got == brute_force(seqs, size)


def test_pending_rows_have_highest_seqs(spark):
    df = spark.createDataFrame([(s,) for s in range(0, 4010, 10)], "seq long")
    rows = count_batches(df).collect()
    pending = [r.seq for r in rows if r.pending]
    assert len(pending) == 1 and max(r.seq for r in rows) == pending[0]


def test_positions_follow_a_composite_order(spark):
    rng = random.Random(3)
    data = [(rng.randint(1, 5), rng.choice([None, float("nan"), 1.0, -0.0, 2.5]), i) for i in range(300)]
    df = spark.createDataFrame(data, "c long, x double, id long").repartition(6)
    order = [F.desc("c"), F.asc_nulls_last("x"), F.asc("id")]
    got = with_positions(df, order, "pos").orderBy("pos").collect()
    expected = df.orderBy(*order).collect()
    assert [r.pos for r in got] == list(range(1, 301))
    assert [r.id for r in got] == [r.id for r in expected]
