"""Find secrets, and tell live credentials from examples by who holds them.

Patterns find candidate values. Across the corpus, each value is then counted
by the distinct owners and the distinct texts that hold it: one that many
owners have copied is an example from some manual, one that a single owner
uses is likely a live credential. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.storage import read_corpus, stored

#: Kinds in their order, with pattern and shortest length of the value.
ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{14,}",
            "hex": "(?<![0-9a-f])[0-9a-f]{16,}"}
KINDS = [*PATTERNS]
LEAST_VALUE = 12
#: Distinct owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 3


def pattern_spans(text: Column, kind: str) -> Column:
    """Spans of all matches of one kind, in code points, with the value in each.

    The pieces between the matches give their positions.
    """
    pattern = F.lit(PATTERNS[kind])
    value = (lambda m: F.regexp_extract(m, ASSIGNMENT, 1)) if kind == "assign" else (lambda m: m)
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.split(text, PATTERNS[kind], -1).alias("gap"))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start: int, kind: int, end: int, "
                   "value: string>>) as spans)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.alias("end"), value(pair["match"]).alias("value"))
        return F.struct(end.alias("at"), F.when(pair["match"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    spans = F.aggregate(pairs, empty, step)["spans"]
    spans = F.filter(spans, lambda s: F.length(s["value"]) >= LEAST_VALUE)
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(empty["spans"])


def find_candidates(docs: DataFrame, owner: str) -> DataFrame:
    """``doc_id``, ``owner``, a text digest and all candidate ``spans`` of every row."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col(owner).alias("owner"), text.alias("text"))
    found = rows.select("doc_id", "owner", F.xxhash64("text").alias("text_hash"),
                        *[pattern_spans(F.col("text"), k).alias(k) for k in KINDS])
    return found.select("doc_id", "owner", "text_hash", F.array_sort(F.concat(*KINDS)).alias("spans"))


def value_ownership(candidates: DataFrame) -> DataFrame:
    """Per candidate value, the number of distinct owners and of distinct texts.

    Rows are first reduced to one per value, owner and text, so a value that a
    third of all rows repeat is counted by many tasks.
    """
    held = candidates.select("owner", "text_hash", F.explode("spans.value").alias("value"))
    held = held.select(F.sha2("value", 256).alias("value_hash"), "owner", "text_hash").distinct()
    owners = held.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("texts"))
    return owners.groupBy("value_hash").agg(F.count("owner").alias("owners"),
                                            F.sum("texts").alias("texts"))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in [*KINDS, "live"]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Every row's candidate spans and which of their values look live.

    A value is live if fewer than ``EXAMPLE_OWNERS`` owners hold it; a null
    owner is no owner. Null and empty texts have no spans; rows that repeat an
    id each have a result.
    """
    found = stored(find_candidates(docs, owner), "secret-candidates")
    live = value_ownership(found).where(F.col("owners") < EXAMPLE_OWNERS)
    held = found.select("doc_id", F.explode(F.array_distinct("spans.value")).alias("value"))
    own = (held.withColumn("value_hash", F.sha2("value", 256)).join(live, "value_hash")
           .groupBy("doc_id").agg(F.collect_set("value").alias("live_values")))
    return found.join(own, "doc_id", "left").select(
        "doc_id", "spans", F.coalesce("live_values", F.expr("cast(array() as array<string>)"))
        .alias("live_values"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its secrets by kind and those that one or two sources alone hold."""
    found = find_secrets(read_corpus(spark, data_dir))
    live = F.transform(F.filter("spans", lambda s: F.array_contains("live_values", s["value"])),
                       lambda s: s.withField("kind", F.lit(len(KINDS))))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(k)))
    return found.select(
        "doc_id", *[count(k).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("spans", live))).alias("spans"),
        F.size("live_values").cast("bigint").alias("n_live"))
