"""Logs of several files, null keys, trailing text and tables without rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from riskstream.functions.skew import attach_group_count
from riskstream.operators import health
from riskstream.operators.decode import decode_messages
from riskstream.schemas import MESSAGE_SCHEMA
from riskstream.sources.tables import read_table


def _messages(spark, payloads, at="2025-09-01 10:05:00"):
    at = dt.datetime.fromisoformat(at)
    return spark.createDataFrame([(None, p.encode(), "t", 0, i, at, 0)
                                  for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def test_only_a_single_object_is_decoded(spark):
    good = json.dumps({"transaction_id": "a", "amount": 5.5})
    rows = decode_messages(_messages(spark, [
        good, f" {good} ", f"{good} trailing", f"{good},{good}", f"[{good}]", "", "5",
        '{"transaction_id": "b", "amount": "Infinity"}',
        '{"transaction_id": "c", "amount": "NaN"}'])).orderBy("offset").collect()
    assert [r.transaction_id for r in rows] == ["a", "a"] + [None] * 5 + ["b", "c"]
    assert rows[0].amount == 5.5 and rows[7].amount is None and rows[8].amount != rows[8].amount


def test_decoding_happens_once_under_a_filter(spark):
    rows = decode_messages(_messages(spark, ["{}"])).where("transaction_id is not null")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("rows_per_task", [2, 1000])
def test_group_counts_keep_null_keys(spark, rows_per_task):
    users = ["u", "u", "u", "u", "u", None, None, None, "v"]
    rows = spark.createDataFrame(list(enumerate(users)), "offset long, user string")
    found = attach_group_count(rows, ["user"], "n", [F.col("offset")], rows_per_task)
    assert sorted((r.offset, r.n) for r in found.collect()) == [
        (i, users.count(u)) for i, u in enumerate(users)]


def test_lag_history_needs_a_whole_hour(spark):
    commits = spark.createDataFrame([], "group_id string, topic string, partition int, "
                                        "committed_offset long, commit_time timestamp")
    assert health.consumer_lag_history(_messages(spark, ["{}"]), commits).count() == 0
