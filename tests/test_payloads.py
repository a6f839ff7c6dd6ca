"""Decoder, gate and cleaner on payload bodies made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from cabflow.operators import clean, gate
from cabflow.sources.payloads import decode_payloads

# A made-up trip in the request format; each edge case changes one field.
BASE = {
    "vendor_id": 2,
    "pickup_datetime": "2024-01-18T21:10:00Z",
    "dropoff_datetime": "2024-01-18T21:38:00Z",
    "passenger_count": 3,
    "trip_distance": 6.75,
    "pickup_longitude": -73.951,
    "pickup_latitude": 40.723,
    "dropoff_longitude": -74.002,
    "dropoff_latitude": 40.7415,
    "total_amount": 31.2,
}


def body(**changes):
    record = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            record.pop(key)
        else:
            record[key] = value
    return json.dumps(record)


def payload_frame(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq long, payload string")


# (body, gate accepts, cleaner keeps); bodies made up for the test, some deliberately broken.
EDGE_ROWS = [
    (body(vendor_id="99"), True, True),
    (body(vendor_id="abc"), False, True),
    (body(pickup_datetime="not-a-time"), False, False),
    (body(pickup_datetime="2025-02-30T00:00:00"), False, False),
    (body(pickup_datetime="2024-12-31T23:30:00-05:00", dropoff_datetime="2025-01-01T05:00:00Z"), True, True),
    (body(dropoff_datetime=None), False, False),
    (body(dropoff_datetime="2024-01-18T21:10:00Z"), True, False),
    (body(dropoff_datetime="2024-01-18T20:45:00Z"), True, False),
    (body(dropoff_datetime="2024-01-18T21:10:00.000001Z"), True, True),
    (body(passenger_count=0), False, True),
    (body(passenger_count="2.0"), True, True),
    (body(passenger_count=1.5), False, True),
    (body(trip_distance=0), False, False),
    (body(trip_distance="NaN"), False, False),
    (body(trip_distance="Infinity"), True, True),
    (body(total_amount=-3.5), False, False),
    (body(total_amount=None), False, False),
    (body(pickup_latitude=999), True, True),
    (body(pickup_latitude=None), False, True),
    (body(passenger_count=3000000000), False, True),
    (body(pickup_datetime=1705612200), True, False),
    (body(pickup_datetime="1705612200000", dropoff_datetime=1705613880), True, False),
    (body(vendor_id=True), False, True),
    (body(vendor_id=...), False, True),
    ("{'vendor_id': 1}", False, False),
    ("[" + body() + "]", False, False),
    ("null", False, False),
    ("", False, False),
    ("vendor_id=1&trip_distance=2.0", False, False),
    (body() + " trailing", False, False),
    (body()[:-10], False, False),
    (json.dumps(BASE, indent=2), True, True),
]


def test_gate_and_cleaner_verdicts(spark):
    df = payload_frame(spark, [b for b, _, _ in EDGE_ROWS])
    accepted = {r.seq for r in gate.accepted_trips(df).collect()}
    kept = {r.seq for r in clean.clean_trips(decode_payloads(df), keep=("seq",)).collect()}
    for i, (b, gate_ok, cleaner_ok) in enumerate(EDGE_ROWS):
        assert (i in accepted) == gate_ok, f"gate on {b!r}"
        assert (i in kept) == cleaner_ok, f"cleaner on {b!r}"


def test_decoder_keeps_text_as_written(spark):
    # Made-up bodies for the test.
    bodies = [
        '{"vendor_id": 2.10, "pickup_datetime": "a\\"b", "passenger_count": true, '
        '"trip_distance": null, "VENDOR_ID": 7, "total_amount": 1e2, "extra": {"vendor_id": 5}}',
        '{"trip_distance": "3.30", "vendor_id": -0.0, "pickup_latitude": 40.700}',
    ]
    rows = decode_payloads(payload_frame(spark, bodies)).orderBy("seq").collect()
    first, second = rows
    assert not first.is_corrupt
    assert first.vendor_id == "2.10"
    assert first.pickup_datetime == 'a"b'
    assert first.passenger_count == "true"
    assert first.trip_distance is None
    assert first.total_amount == "1e2"
    assert first.dropoff_datetime is None
    assert second.trip_distance == "3.30" and second.vendor_id == "-0.0" and second.pickup_latitude == "40.700"


def test_corrupt_bodies_have_no_fields(spark):
    # Deliberately malformed bodies, made up for the test.
    bodies = ["[1]", "null", "", "   ", "{'a': 1}", "{} {}", '{"vendor_id": NaN}', '{"vendor_id": 01}']
    rows = decode_payloads(payload_frame(spark, bodies)).collect()
    assert all(r.is_corrupt for r in rows)
    assert all(r.vendor_id is None for r in rows)


def test_reject_report_rules(spark):
    # Made-up bodies for the test, each breaking one rule ("not json" is deliberately corrupt).
    bodies = [
        body(vendor_id=...),
        body(vendor_id=None),
        body(vendor_id="x"),
        body(passenger_count=0, trip_distance="NaN", total_amount=...),
        "not json",
        body(),
    ]
    rows = gate.reject_report(payload_frame(spark, bodies)).collect()
    got = {(r.seq, r.field, r.rule) for r in rows}
    assert got == {
        (0, "vendor_id", "missing"),
        (1, "vendor_id", "null"),
        (2, "vendor_id", "type"),
        (3, "passenger_count", "range"),
        (3, "trip_distance", "range"),
        (3, "total_amount", "missing"),
        (4, None, "body"),
    }
    assert {r.payload for r in rows if r.seq == 4} == {"not json"}


def test_validation_parts(spark):
    # Made-up bodies for the test.
    bodies = [body(), body(vendor_id="x", passenger_count=0), body(passenger_count=-1, total_amount=0), "[]"]
    df = payload_frame(spark, bodies)
    part_one = {r.seq: (r.is_object, r.failed_fields) for r in gate.validate_required_types(df).collect()}
    assert part_one[0] == (True, [])
    assert part_one[1] == (True, ["vendor_id"])
    assert part_one[2] == (True, [])
    assert part_one[3][0] is False and len(part_one[3][1]) == 10
    part_two = {r.seq: r.failed_fields for r in gate.validate_ranges(df).collect()}
    assert part_two == {0: [], 2: ["passenger_count", "total_amount"]}


def test_gate_values(spark):
    bodies = [body(pickup_datetime=1705612200, dropoff_datetime="1705613880000", passenger_count="2.0")]
    row = gate.accepted_trips(payload_frame(spark, bodies)).first()
    assert row.passenger_count == 2
    assert row.pickup_datetime.replace(tzinfo=None).isoformat() == "2024-01-18T21:10:00"
    assert row.dropoff_datetime.replace(tzinfo=None).isoformat() == "2024-01-18T21:38:00"


def test_cleaning_is_idempotent(spark):
    df = payload_frame(spark, [b for b, _, _ in EDGE_ROWS])
    once = clean.clean_trips(decode_payloads(df), keep=("seq",))
    twice = clean.clean_trips(once.select("seq", *[F.col(c) for c in once.columns[1:11]]), keep=("seq",))
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("parts", [1, 3])
def test_gate_does_not_depend_on_split(spark, parts):
    df = payload_frame(spark, [b for b, _, _ in EDGE_ROWS]).repartition(parts)
    assert gate.accepted_trips(df).count() == sum(1 for _, ok, _ in EDGE_ROWS if ok)


def test_reconciliation_counts_every_payload(spark, tmp_path):
    from cabflow.plans import raw

    df = payload_frame(spark, [b for b, _, _ in EDGE_ROWS])
    folder = str(tmp_path)
    df.withColumn("received_at", F.current_timestamp()).select("seq", "received_at", "payload").write.parquet(
        f"{folder}/trip_payloads.parquet"
    )
    got = {(r.gate_accepts, r.cleaner_keeps): r.payloads for r in raw.gate_cleaner_reconciliation(spark, folder).collect()}
    expected = {}
    for _, g, c in EDGE_ROWS:
        expected[(g, c)] = expected.get((g, c), 0) + 1
    assert got == expected


def test_text_after_the_object_is_refused(spark):
    good = body()
    bodies = [good + end for end in ("", " \n", "]", "] junk", "],[" + good, "," + good, ",", "}", "//x")] + ["null", "[]", ""]
    rows = {r.seq: r.is_corrupt for r in decode_payloads(payload_frame(spark, bodies)).collect()}
    assert [rows[i] for i in range(len(bodies))] == [False, False] + [True] * 10


def test_number_text_comes_from_the_top_level(spark):
    bodies = [
        '{"extra":{"total_amount":2.10},"total_amount":2.1}', '{"total_amount":2.1,"extra":[{"total_amount":2.10}]}',
        '{"note":"{\\"total_amount\\":2.100, ","total_amount":2.10}',
    ]
    rows = {r.seq: r.total_amount for r in decode_payloads(payload_frame(spark, bodies)).collect()}
    assert [rows[i] for i in range(3)] == ["2.1", "2.1", "2.10"]


def test_numbers_keep_their_text_at_any_depth(spark):
    long = "word 7, " * 20_000
    bodies = {
        '{"x":{"total_amount":2.10,"a":{"b":{"c":{"d":1}}}},"total_amount":2.1}': "2.1",
        '{"total_amount":-0}': "-0",
        '{"total_amount" : -0.50e+01 }': "-0.50e+01",
        '{"total_amount":1e999,"x":[1,[2,{"total_amount":3}]]}': "1e999",
        '{"x":"\\\\","total_amount":10.00,"y":"\\",5,"}': "10.00",
        '{"note":"' + long + '","total_amount":3.0,"more":"' + long + '"}': "3.0",
        '{"total_amount":123456789012345678901234567890.10}': "123456789012345678901234567890.10",
    }
    # Made up for this test: bodies that must not become valid by quoting their numbers.
    broken = ['{1:2,"total_amount":1}', '{"total_amount":007}', '{"total_amount":1.}', '{"total_amount":.5}', '{"total_amount":-}',
              '{"total_amount":1 2}', '{"total_amount":+1}', '{"total_amount":1e}', '{"total_amount":1"2"}', '{"total_amount":0x1}', "5", "[5]"]
    rows = {r.seq: r for r in decode_payloads(payload_frame(spark, [*bodies, *broken])).collect()}
    got = [rows[i].total_amount for i in range(len(bodies))]
    assert got == list(bodies.values())
    assert all(rows[len(bodies) + i].is_corrupt for i in range(len(broken))), [b for i, b in enumerate(broken) if not rows[len(bodies) + i].is_corrupt]


def test_gate_refuses_long_fractions(spark):
    bodies = [body(vendor_id="MARK").replace('"MARK"', text) for text in ("1.0000000000000000000001", "1.0000", "10e-1", "1")]
    accepted = gate.accepted_trips(payload_frame(spark, bodies)).collect()
    assert {r.seq for r in accepted} == {1, 2, 3}


def test_gate_reads_all_digits(spark):
    huge = body(trip_distance="HUGE").replace('"HUGE"', "1e400")
    bodies = [
        body(vendor_id=1e-30), body(vendor_id="1.0000000000000000001"), body(vendor_id="1.000"), huge,
        body(vendor_id="1e2"), body(vendor_id="2147483648"), body(vendor_id=".5"),
    ]
    accepted = {r.seq for r in gate.accepted_trips(payload_frame(spark, bodies)).collect()}
    assert accepted == {2, 3, 4}
