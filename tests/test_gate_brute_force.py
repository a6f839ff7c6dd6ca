"""The ingest gate against a plain-Python statement of its rules over whole tables."""

import datetime as dt
import json
import math
import os
import re
from decimal import Decimal, InvalidOperation

import pytest

from cabflow.operators import gate
from cabflow.schema import TRIP_FIELDS

from helpers import normalise

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
NON_FINITE = re.compile(r"(?i)(nan|[+-]?infinity)")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?")
UTC = dt.timezone.utc


def _reject_constant(name):
    raise ValueError(name)


def _text(value):
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def _iso(t):
    m = ISO.fullmatch(t)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                            int((frac or "").ljust(6, "0") or 0), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def judge(body):
    """(failures as (field, rule) pairs, values) following the gate's rules."""
    try:
        obj = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        return [(None, "body")], None
    failures, values = [], {}
    for f in TRIP_FIELDS:
        if f not in obj:
            failures.append((f, "missing"))
            continue
        if obj[f] is None:
            failures.append((f, "null"))
            continue
        t = _text(obj[f]).strip(" \t\n\r\f\v")
        value = None
        if f in ("vendor_id", "passenger_count"):
            if DECIMAL.fullmatch(t):
                try:
                    d = Decimal(t)
                    if d == d.to_integral_value() and -(2**31) <= d <= 2**31 - 1:
                        value = int(d)
                except InvalidOperation:
                    value = None
        elif f.endswith("datetime"):
            if DECIMAL.fullmatch(t):
                seconds = Decimal(t)
                if abs(seconds) > Decimal("2e10"):
                    seconds = seconds / 1000
                if Decimal(-62135596800) < seconds < Decimal(253402300800):
                    micros = int((seconds * 1_000_000).to_integral_value())
                    value = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)
            else:
                value = _iso(t)
        elif DECIMAL.fullmatch(t) or NON_FINITE.fullmatch(t):
            value = float(t)
        if value is None:
            failures.append((f, "type"))
            continue
        if f in ("passenger_count", "trip_distance", "total_amount") and not (value > 0 and not (
            isinstance(value, float) and math.isnan(value)
        )):
            failures.append((f, "range"))
            continue
        values[f] = value
    return failures, values


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gate_matches_python_rules(spark, data_root, scale):
    payloads = spark.read.parquet(os.path.join(data_root, scale, "trip_payloads.parquet"))
    judged = {r.seq: judge(r.payload) for r in payloads.select("seq", "payload").collect()}
    expected_rejects = [(seq, f, rule) for seq, (fails, _) in judged.items() for f, rule in fails]
    got_rejects = [(r.seq, r.field, r.rule) for r in gate.reject_report(payloads).collect()]
    assert normalise(got_rejects) == normalise(expected_rejects)
    expected_values = [
        (seq, *[vals[f] for f in TRIP_FIELDS]) for seq, (fails, vals) in judged.items() if not fails
    ]
    got = [tuple(r) for r in gate.accepted_trips(payloads).collect()]
    got = [(r[0], *[v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in r[1:]]) for r in got]
    assert normalise(got) == normalise(expected_values)
