"""Reports over alerts, limits and merchants on small hand-worked rows.

All ids, amounts and times below are made up for the tests.
"""

import json
import os
from datetime import datetime, timedelta

import pytest

from riskstream.operators import  notifications
from riskstream.schemas import MESSAGE_SCHEMA

START = datetime(2024, 1, 1, 10)


def test_notifications_join_alerts_within_the_gap(spark):
    def alert(user, minutes, transaction, amount, severity="HIGH", micros=0):
        at = None if minutes is None else START + timedelta(minutes=minutes, microseconds=micros)
        return user, at, transaction, amount, severity

    rows = [alert("a", 0, "t1", 10.0), alert("a", 30, "t2", None), alert("a", 55, "t2", 5.0),
            alert("a", 85, "t3", float("nan"), micros=1), alert("a", 60, "t9", 99.0, "MEDIUM"),
            alert("a", None, "t4", None), alert("a", None, "t4", None), alert("b", 31, "t5", 1.0)]
    alerts = spark.createDataFrame(
        rows, "user_id string, created_at timestamp, transaction_id string, amount double,"
              " severity string")
    found = {(r["user_id"], r["first_alert_at"]): tuple(r)[2:]
             for r in notifications.alert_notifications(alerts).collect()}
    at = lambda minutes, micros=0: START + timedelta(minutes=minutes, microseconds=micros)
    assert found == {
        ("a", at(0)): (at(55), 3, 2, 15.0),
        ("a", at(85, 1)): (at(85, 1), 1, 1, 0.0),
        ("a", None): (None, 2, 1, 0.0),
        ("b", at(31)): (at(31), 1, 1, 1.0)}
    assert notifications.alert_notifications(alerts.limit(0)).count() == 0


@pytest.fixture
def small_log(spark, scratch):
    """Three messages in as many files: one valid, one without a user, one broken."""
    good = {"transaction_id": "t1", "user_id": "u", "merchant_id": "m", "amount": 1.5,
            "timestamp": "2024-01-01T10:00:00.000000"}
    values = [json.dumps(good), json.dumps(good | {"user_id": None}), "{broken"]
    rows = [(None, v.encode(), "txns", 0, i, START, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(
        f"{scratch}/txn_messages.parquet")
    return scratch
