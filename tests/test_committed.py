"""Tables with atomic commits: all of a commit counts, or nothing of it."""

import pytest

from riskstream.sources.committed import CommittedTables


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def store(spark, scratch):
    return CommittedTables(spark, f"{scratch}/store")


def test_commits_add_up_in_all_tables(spark, store):
    a, b = spark.range(2), spark.createDataFrame([("x",)], "name string")
    assert store.read("a", a.schema).collect() == [] and store.last == 0 and store.info == {}
    assert store.commit({"a": a, "b": b}, {"note": 1}) == 1
    assert store.commit({"a": a.where("id = 1")}) == 2
    again = CommittedTables(spark, store.root)
    assert again.info == {"note": 1}
    assert rows(again.read("a", a.schema)) == [(0, 1), (1, 1), (1, 2)]
    assert rows(again.read("a", a.schema, first=2)) == [(1, 2)]
    assert rows(again.read("b", b.schema)) == [("x", 1)]
    assert [r.info for r in again.records().orderBy("commit").collect()] == ['{"note": 1}'] * 2


def test_a_crash_between_writes_leaves_the_last_version(spark, store):
    df = spark.range(1)
    store.commit({"a": df, "b": df}, {"batch": 0})
    crashed = store.begin()
    store.write(crashed, {"a": df})
    for reader in (store, CommittedTables(spark, store.root)):
        assert rows(reader.read("a", df.schema)) == rows(reader.read("b", df.schema)) == [(0, 1)]
        assert reader.info == {"batch": 0}
    restarted = CommittedTables(spark, store.root)
    assert restarted.commit({"a": df, "b": df}, {"batch": 1}) == crashed + 1
    for reader in (restarted, CommittedTables(spark, store.root)):
        assert rows(reader.read("a", df.schema)) == rows(reader.read("b", df.schema)) == [(0, 1), (0, 3)]


def test_a_second_writer_is_refused(spark, store):
    other = CommittedTables(spark, store.root)
    store.begin()
    with pytest.raises(RuntimeError, match="another writer"):
        other.begin()
