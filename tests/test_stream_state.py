"""Jobs that keep state between micro-batches give what one pass over all rows gives."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from riskstream.operators import decode
from riskstream.operators.linked_accounts import linked_account_groups
from riskstream.schemas import MESSAGE_SCHEMA
from riskstream.sources.committed import CommittedTables
from riskstream.streaming import current

START = datetime(2025, 9, 1)


def made_up_messages(count=150, seed=1):
    """Messages made up for the test: few users, some late, undated, repeated or without an id."""
    pick, rows = Random(seed), []
    for i in range(count):
        received = START + timedelta(seconds=60 * i)
        event = received - timedelta(seconds=pick.choice([0, 5, 200, 3600, 3601, -60]))
        body = {"transaction_id": f"t{pick.randrange(count)}", "user_id": pick.choice("abc"),
                "merchant_id": "m", "amount": pick.choice([None, 5.0, 2000.0, float(i)]),
                "ip_address": "1.1.1.1", "device_type": pick.choice(["WEB", "POS", None]),
                "timestamp": event.isoformat(timespec="microseconds") if pick.random() < .95 else None}
        if pick.random() < .05:
            del body["user_id"]
        rows.append((None, json.dumps(body).encode(), "t", i % 2, i, received, 0))
    return rows


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(made_up_messages(), MESSAGE_SCHEMA).persist()


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r)
                   for r in df.collect()), key=str)


def run(job, df, column, cuts):
    """Feed rows in pieces, each of them twice as after a crash."""
    for i, (low, high) in enumerate(zip([-1, *cuts], [*cuts, 10**6])):
        piece = df.where((F.col(column) > low) & (F.col(column) <= high))
        job.process_batch(piece, i)
        job.process_batch(piece, i)
    return job


@pytest.mark.parametrize("cuts", [[], [3, 70, 71]])
def test_current_transactions(spark, messages, scratch, cuts):
    job = run(current.CurrentTransactions(CommittedTables(spark, scratch)), messages, "offset", cuts)
    valid = decode.valid_transactions(decode.decode_messages(messages)).orderBy("offset").collect()
    wanted = {}
    for r in valid:
        old = wanted.get(r.transaction_id)
        wanted[r.transaction_id] = (r.offset, r.amount, r.user_id, (old[3] if old else 0) + 1,
                                    old[4] if old else r.amount)
    found = {r.transaction_id: (r.offset, r.amount, r.user_id, r.messages, r.first_amount)
             for r in job.results().collect()}
    assert found == wanted


@pytest.fixture(scope="module")
def scored(messages):
    valid = decode.valid_transactions(decode.decode_messages(messages))
    return valid.withColumn("batch_seq", F.floor(F.col("offset") / 20)).withColumn(
        "is_fraud", (F.coalesce("amount", F.lit(0.0)) > 1200).cast("int")).persist()


def test_linked_accounts(spark):
    # Sightings made up for the test: user, address and minute.
    sightings = [("a", "1", 0), ("b", "1", 60), ("c", "1", 121), ("c", "2", 500), ("d", "2", 559),
                 ("e", "3", 10), ("e", "3", 20), ("f", "", 10), ("g", "", 10), ("h", None, 10),
                 ("i", "4", 59), ("j", "4", 119), ("k", "4", 179), ("l", "5", None), ("m", "5", 3)]
    valid = spark.createDataFrame(
        [(f"t{i}", user, address, None if minute is None else START + timedelta(minutes=minute))
         for i, (user, address, minute) in enumerate(sightings)],
        "transaction_id string, user_id string, ip_address string, event_time timestamp")
    chargebacks = spark.createDataFrame(
        [("t0", START, True), ("t0", START, False), ("t4", START, None), ("t12", START, True)],
        "transaction_id string, reported_at timestamp, confirmed_fraud boolean")
    found = {r.user_id: tuple(r)[1:] for r in linked_account_groups(valid, chargebacks).collect()}
    assert found == {"a": ("a", 2, 1), "b": ("a", 2, 1), "c": ("c", 2, 0), "d": ("c", 2, 0),
                     **{user: ("i", 3, 1) for user in "ijk"}}


def test_partitions_grow_with_the_micro_batch(spark, monkeypatch):
    from riskstream import session

    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    rows = spark.range(0, 5000, 1, 1).selectExpr("0 as partition", "id as offset")
    with session.spread_batch(rows, spark) as spread:
        assert spread.rdd.getNumPartitions() == 50 == int(spark.conf.get(name))
        assert max(spread.rdd.glom().map(len).collect()) < 200
        assert spread.count() == 5000
    with session.spread_batch(rows.limit(10), spark) as spread:
        assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spark.conf.get(name) == usual
