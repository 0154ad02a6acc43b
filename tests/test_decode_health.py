"""Decoding edge cases, quarantine reasons, publish round trip, and the
health checks' boundaries. Payloads are made up for the test, including the
deliberately broken ones."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskstream.operators import decode, health
from riskstream.schemas import MESSAGE_SCHEMA

BASE = {"transaction_id": "t1", "user_id": "u1", "merchant_id": "m1", "amount": 10.5,
        "currency": "USD", "country": "US", "city": "X", "device_type": "WEB",
        "ip_address": "1.2.3.4", "payment_method": "UPI",
        "timestamp": "2025-09-01T10:00:00.123456"}


def _msgs(spark, payloads):
    rows = [(None, p, "t", 0, i, datetime(2025, 9, 1, 12, 0, i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _enc(d):
    return json.dumps(d).encode()


def test_decode_cases(spark):
    payloads = [
        b"{not json", b"[1, 2]", b"{}", b"", None,
        _enc({**BASE, "extra": "x" * 5000, "amount": 7}),
        _enc({**BASE, "amount": "12.5", "user_id": 7}),
        _enc({**BASE, "amount": "NaN"}),
        _enc({**BASE, "timestamp": "2025-09-01T10:00:00.123"}),
        _enc({**BASE, "timestamp": "2025-09-01T10:00:00"}),
        _enc({**BASE, "timestamp": "2025-09-01T10:00:00.1234"}),
        _enc({**BASE, "timestamp": "2025-09-01T10:00:00.123Z"}),
        _enc({**BASE, "timestamp": "2025-09-01 10:00:00.123456"}),
        b'{"transaction_id": "t\xff1", "user_id": "u\\u00e9", "merchant_id": " m1 "}',
    ]
    rows = decode.decode_messages(_msgs(spark, payloads)).orderBy("offset").collect()
    for r in rows[:5]:
        assert all(r[c] is None for c in ["transaction_id", "user_id", "amount", "timestamp_text"])
    assert rows[5]["amount"] == 7.0 and rows[5]["transaction_id"] == "t1"
    assert rows[6]["amount"] is None and rows[6]["user_id"] == "7" and rows[6]["currency"] == "USD"
    assert rows[7]["amount"] != rows[7]["amount"]
    assert rows[8]["event_time"] == datetime(2025, 9, 1, 10, 0, 0, 123000)
    assert rows[5]["event_time"] == datetime(2025, 9, 1, 10, 0, 0, 123456)
    for r in rows[9:13]:
        assert r["event_time"] is None and r["timestamp_text"] is not None
    assert rows[13]["transaction_id"] == "t�1"
    assert rows[13]["user_id"] == "ué" and rows[13]["merchant_id"] == " m1 "


def test_quarantine_reasons(spark):
    payloads = [b"{oops", _enc({**BASE, "user_id": None}),
                _enc({k: v for k, v in BASE.items() if k not in ("transaction_id", "merchant_id")}),
                _enc({**BASE, "user_id": ""}), None]
    out = decode.quarantine(decode.decode_messages(_msgs(spark, payloads), keep_raw=True))
    got = {r["offset"]: (r["reason"], r["missing"], r["raw"]) for r in out.collect()}
    assert got[0] == ("UNDECODABLE", ["transaction_id", "user_id", "merchant_id"], "{oops")
    assert got[1][:2] == ("MISSING_ID", ["user_id"])
    assert got[2][:2] == ("MISSING_ID", ["transaction_id", "merchant_id"])
    assert 3 not in got
    assert got[4] == ("UNDECODABLE", ["transaction_id", "user_id", "merchant_id"], None)


def test_consumer_lag_cases(spark):
    t0 = datetime(2025, 9, 1)
    log = spark.createDataFrame(
        [(0, 99, t0), (1, 49, t0), (2, 69, t0)], "partition int, offset long, timestamp timestamp")
    commits = spark.createDataFrame(
        [("g", "t", 0, 40, t0), ("g", "t", 2, 70, t0), ("g", "t", 2, 70, t0)],
        "group_id string, topic string, partition int, committed_offset long, commit_time timestamp")
    as_of = F.lit(t0).cast("timestamp")
    row = health.consumer_lag(log, commits, "g", as_of).first()
    assert (row["lag"], row["partitions"]) == (110, 3)
    empty = log.where(F.lit(False))
    with pytest.raises(Exception):
        health.consumer_lag(empty, commits, "g", as_of).collect()


def test_freshness_and_health_bounds(spark):
    t0 = datetime(2025, 9, 1)
    stored = spark.createDataFrame([(t0,)], "timestamp timestamp")

    def gap_ok(seconds):
        at = F.lit(t0 + timedelta(seconds=seconds)).cast("timestamp")
        return health.freshness_gap(stored, at).first()["ok"]

    assert gap_ok(0) and gap_ok(300)
    assert not gap_ok(300.001) and not gap_ok(-1)
    empty = stored.where(F.lit(False))
    at = F.lit(t0).cast("timestamp")
    assert health.freshness_gap(empty, at).first()["ok"] is False

    def verdict(lag, fresh_df):
        lag_df = spark.createDataFrame([(t0, lag)], "as_of timestamp, lag long")
        return health.stream_health(lag_df, health.freshness_gap(fresh_df, at)).first()

    near = spark.createDataFrame([(t0 - timedelta(seconds=10),)], "timestamp timestamp")
    assert verdict(40000, near)["healthy"] is True
    r = verdict(40001, near)
    assert (r["healthy"], r["issues"]) == (False, "lag too high")
    r = verdict(40001, empty)
    assert r["issues"] == "lag too high | freshness gap invalid"
    assert health.row_count_check(empty).first().asDict() == {"row_count": 0, "ok": False}
