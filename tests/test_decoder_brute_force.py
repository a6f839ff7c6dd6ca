"""The payload decoder against a plain-Python strict JSON decoder over whole tables."""

import json
import os

import pytest

from cabflow.schema import TRIP_FIELDS
from cabflow.sources.payloads import decode_payloads


def _reject_constant(name):
    raise ValueError(f"non-standard number {name}")


def python_decode(body):
    """(is_corrupt, ten field texts) with numbers kept exactly as written."""
    if body is None:
        return True, [None] * 10
    try:
        obj = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except ValueError:
        return True, [None] * 10
    if not isinstance(obj, dict):
        return True, [None] * 10
    out = []
    for name in TRIP_FIELDS:
        value = obj.get(name)
        if value is None or isinstance(value, str):
            out.append(value)
        elif isinstance(value, bool):
            out.append("true" if value else "false")
        else:
            out.append(json.dumps(value, separators=(",", ":")))
    return False, out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoder_matches_python(spark, data_root, scale):
    payloads = spark.read.parquet(os.path.join(data_root, scale, "trip_payloads.parquet"))
    expected = {r.seq: python_decode(r.payload) for r in payloads.select("seq", "payload").collect()}
    mismatches = []
    for r in decode_payloads(payloads).collect():
        corrupt, fields = expected[r.seq]
        got = [r[f] for f in TRIP_FIELDS]
        if r.is_corrupt != corrupt or (not corrupt and got != fields):
            mismatches.append((r.seq, r.is_corrupt, got, corrupt, fields))
    assert not mismatches, mismatches[:3]
