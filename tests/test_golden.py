"""A two-batch case with hand-worked results: rule flags, alerts, batch risk
scores, staged updates, merged profiles and replay safety.

All ids, amounts and profiles below are made up for the test.
"""

import json
from datetime import datetime

import pytest

from riskstream.plans import queries as q
from riskstream.schemas import MESSAGE_SCHEMA

ROWS = [
    # batch, id, user, merchant, amount, country, city, device, time
    (0, "t01", "U0001", "M001", 100.00, "IN", "Mumbai", "MOBILE", "10:00:00"),
    (0, "t02", "U0001", "M001", 200.00, "IN", "Mumbai", "MOBILE", "10:00:01"),
    (0, "t03", "U0001", "M002", 300.00, "US", "New York", "WEB", "10:00:02"),
    (0, "t04", "U0001", "M002", 1400.00, "IN", "Delhi", "MOBILE", "10:00:03"),
    (0, "t05", "U0002", "M001", 1200.00, "UK", "London", "MOBILE", "10:00:04"),
    (0, "t06", "U0002", "M001", 1200.01, "UK", "London", "MOBILE", "10:00:05"),
    (0, "t07", "U0002", "M002", 99.99, "UK", None, "MOBILE", "10:00:06"),
    (0, "t08", "U0003", "M003", None, None, None, None, "10:00:07"),
    (1, "t09", "U0002", "M001", 50.00, "SG", "Singapore", "WEB", "09:59:00"),
]


def _message(row, offset):
    batch, tid, user, merchant, amount, country, city, device, t = row
    payload = {"transaction_id": tid, "user_id": user, "merchant_id": merchant, "amount": amount,
               "currency": "USD", "country": country, "city": city, "device_type": device,
               "ip_address": "10.0.0.1", "payment_method": "UPI",
               "timestamp": f"2024-01-01T{t}.000000"}
    return (user.encode(), json.dumps(payload).encode(), "txns", 0, offset,
            datetime(2024, 1, 1, 12, 0, offset), 0)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    msgs = [_message(r, i) for i, r in enumerate(ROWS)]
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).write.parquet(f"{root}/txn_messages.parquet")
    spark.createDataFrame(
        [("ck", 0, 0, 0, 8, datetime(2024, 1, 1, 12, 1)),
         ("ck", 1, 0, 8, 9, datetime(2024, 1, 1, 12, 2)),
         ("ck", 1, 0, 8, 9, datetime(2024, 1, 1, 12, 2))],
        "checkpoint_id string, batch_id long, partition int, start_offset long, end_offset long,"
        " trigger_time timestamp").write.parquet(f"{root}/micro_batches.parquet")
    seen = datetime(2023, 12, 31)
    spark.createDataFrame(
        [("U0001", "IN", 300.0, 100.0, ["MOBILE"], seen, 0.3),
         ("U0009", "SG", 200.0, 50.0, ["MOBILE"], seen, 0.2)],
        "user_id string, home_country string, avg_amount double, std_amount double,"
        " normal_devices array<string>, last_transaction timestamp, risk_score double"
    ).write.parquet(f"{root}/user_profiles.parquet")
    spark.createDataFrame(
        [("M001", 500.0, 10, "ECOM", 0.8), ("M009", 50.0, 5, "TRAVEL", 0.7)],
        "merchant_id string, avg_amount double, txn_count long, category string, risk_score double"
    ).write.parquet(f"{root}/merchant_profiles.parquet")
    return root


def _by_id(df, *cols):
    return {r["transaction_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_final_profiles(spark, golden_dir):
    users = {r["user_id"]: r for r in q.final_user_profiles(spark, golden_dir).collect()}
    assert set(users) == {"U0001", "U0002", "U0009"}
    u1 = users["U0001"]
    assert u1["home_country"] == "IN" and u1["avg_amount"] == pytest.approx(500.0)
    assert u1["std_amount"] == pytest.approx(605.530071, abs=1e-5)
    assert u1["normal_devices"] == ["MOBILE", "WEB"] and u1["risk_score"] == 0.5
    u2 = users["U0002"]
    assert (u2["home_country"], u2["avg_amount"], u2["std_amount"], u2["normal_devices"]) == \
        ("SG", 50.0, None, ["WEB"])
    assert users["U0009"]["risk_score"] == 0.2
    merchants = {r["merchant_id"]: r for r in q.final_merchant_profiles(spark, golden_dir).collect()}
    m1 = merchants["M001"]
    assert (m1["avg_amount"], m1["txn_count"], m1["category"], m1["risk_score"]) == \
        (50.0, 15, "UNKNOWN", 0.5)
    assert merchants["M002"]["txn_count"] == 3
    assert merchants["M002"]["avg_amount"] == pytest.approx(599.996667, abs=1e-5)
    assert merchants["M003"]["avg_amount"] is None and merchants["M003"]["txn_count"] == 1
    assert merchants["M009"]["txn_count"] == 5 and merchants["M009"]["category"] == "TRAVEL"


def test_first_batch_upserts(spark, golden_dir):
    users = {r["user_id"]: r for r in q.upsert_user_profiles(spark, golden_dir).collect()}
    assert users["U0002"]["avg_amount"] == pytest.approx(833.333333, abs=1e-5)
    assert users["U0002"]["std_amount"] == pytest.approx(635.093956, abs=1e-5)
    assert "U0003" not in users
    merchants = {r["merchant_id"]: r for r in q.upsert_merchant_profiles(spark, golden_dir).collect()}
    assert merchants["M001"]["txn_count"] == 14
    assert merchants["M001"]["avg_amount"] == pytest.approx(675.0025)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merging_a_batch_twice_counts_once(spark, golden_dir, scratch):
    merge = lambda batch: {r.merchant_id: r.txn_count for r in q.upsert_merchant_profiles(
        spark, golden_dir, "ck", batch, root=f"{scratch}/merged").collect()}
    assert merge(0)["M001"] == merge(0)["M001"] == 14
    assert merge(1)["M001"] == merge(0)["M001"] == merge(1)["M001"] == 15
