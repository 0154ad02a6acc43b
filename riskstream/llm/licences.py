"""Find licence statements by a trained paragraph classifier.

A logistic regression over hashed word pairs tells the licence family of a
passage. It is trained on the usual notices of each family, alone and mixed
with ordinary text, against passages of the corpus as the unknown class. A
family counts only if its probability exceeds what ordinary passages kept out
of training reach, and if the passage holds most of a notice of that family and
no more of another family's. Headers are often wrapped at some 70 characters,
so short lines are read together with those that follow.
All of it is DataFrame functions and Spark's own estimators.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.llm.storage import read_corpus, stored

#: Usual notices of each family.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the Apache License."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this "
               "file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the Software), to deal in the Software "
            "without restriction."),
    ("isc", "Released under the ISC License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License."),
    ("gpl", "GNU General Public License, Version 2."),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Lesser General Public License."),
    ("lgpl", "GNU Lesser General Public License, Version 2.1."),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Affero General Public License."),
    ("agpl", "GNU Affero General Public License, Version 3."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Use of this source code is governed by a BSD-style license."),
    ("epl", "This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License 2.0."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc", "Licensed under CC BY-NC 4.0."),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 License."),
]
FAMILIES = ["unknown", *dict.fromkeys(family for family, _ in NOTICES)]
#: Passages of the corpus that stand for ordinary text in training, at most.
SAMPLE_ROWS = 2000
#: Ordinary passages that each notice is mixed with in training.
MIXED_ROWS = 20
FEATURES = 1 << 12
#: Share of a notice's word pairs that a passage must hold to confirm it.
LEAST_SHARE = 0.6
#: Longest line that may be wrapped, and lines of a passage of such lines.
WRAPPED_LENGTH, WRAPPED_LINES = 120, 4


def word_pairs(text: Column) -> Column:
    """Distinct neighbouring words of a text, in lower case without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``place`` and ``paragraph`` for every line with text.

    A short line comes with the short ones right after it, up to a blank line
    or one that holds nothing but comment marks. ``text_key`` tells rows that
    share an id from each other.
    """
    text = F.coalesce("text", F.lit(""))
    lines = [f"line{i}" for i in range(WRAPPED_LINES)]
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias(lines[0]))
    # Each line is exploded with those after it only, not with the whole text.
    rows = rows.withColumns({name: F.slice(lines[0], i + 1, F.size(lines[0]))
                             for i, name in enumerate(lines) if i})
    rows = rows.select("doc_id", "text_key", F.posexplode(F.arrays_zip(*lines)).alias("place", "own"))
    found, wrapped = [F.col("own.line0")], F.length("own.line0") <= WRAPPED_LENGTH
    for name in lines[1:]:
        after = F.col("own")[name]
        wrapped = wrapped & (F.length(after) <= WRAPPED_LENGTH) & after.rlike(r"[\p{L}\p{N}]")
        found.append(F.when(wrapped, after))
    return (rows.where(F.col("own.line0").rlike(r"[\p{L}\p{N}]"))
            .select("doc_id", "text_key", "place", F.concat_ws(" ", *found).alias("paragraph")))


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs",
                     outputCol="features").transform(rows)


def train(lines: DataFrame, rows: int = SAMPLE_ROWS):
    """The classifier, and the probability that no ordinary passage exceeded.

    A fifth of the ordinary passages is kept out of training to find that limit.
    """
    spark = lines.sparkSession
    notices = spark.createDataFrame([(float(FAMILIES.index(f)), n) for f, n in NOTICES],
                                    "label double, paragraph string")
    ordinary = stored(lines.where(~F.lower("paragraph").rlike("licen[sc]e|permi(t|ssion)"))
                      .orderBy(F.xxhash64("doc_id", "place", "paragraph")).limit(rows)
                      .select(F.lit(0.0).alias("label"), "paragraph"), "ordinary-paragraphs")
    kept_out = F.pmod(F.xxhash64(F.lit("kept out"), "paragraph"), F.lit(5)) == 0
    each = F.array(*[F.struct(F.lit(float(FAMILIES.index(f))).alias("label"), F.lit(n).alias("notice"))
                     for f, n in NOTICES])
    mixed = ordinary.where(~kept_out).limit(MIXED_ROWS).select(
        F.substring("paragraph", 1, 200).alias("other"), F.explode(each).alias("own")).select(
            "own.label", F.concat_ws(" ", "own.notice", "other").alias("paragraph"))
    passages = (notices.union(mixed).withColumn("kept_out", F.lit(False))
                .union(ordinary.withColumn("kept_out", kept_out)))
    # The sample is bounded, and every step of the training is a job over it: one partition is quickest.
    sample = _hashed(stored(passages.select("label", "kept_out", word_pairs(F.col("paragraph")).alias("pairs"))
                            .coalesce(1), "licence-sample"))
    model = LogisticRegression(regParam=1e-3, maxIter=30, family="multinomial").fit(
        sample.where("not kept_out"))
    known = _families(model, sample.where("kept_out")).agg(F.max("probability")).first()[0]
    return model, max(0.5, known or 0.0)


def _families(model, rows: DataFrame) -> DataFrame:
    """The likeliest family other than ``unknown``, with its probability."""
    chances = F.slice(vector_to_array("probability"), 2, len(FAMILIES) - 1)
    return (model.transform(rows).withColumn("chances", chances)
            .withColumn("probability", F.array_max("chances"))
            .withColumn("family", F.get(F.array(*[F.lit(f) for f in FAMILIES[1:]]),
                                        (F.array_position("chances", F.array_max("chances")) - 1)
                                        .cast("int"))))


def notice_pairs(spark: SparkSession) -> list[tuple[str, list[str]]]:
    """Family and word pairs of each notice."""
    rows = spark.createDataFrame(NOTICES, "family string, notice string")
    return [tuple(row) for row in rows.select("family", word_pairs(F.col("notice"))).collect()]


def may_hold_notice(pairs: Column, notices: list[tuple[str, list[str]]]) -> Column:
    """False only if a passage with these word pairs can't hold enough of any notice.

    A passage that holds enough of a notice lacks few of its pairs, so it has
    one of any that are more than these. The longest are the rarest elsewhere.
    """
    telling = {pair for _, own in notices
               for pair in sorted(own, key=len, reverse=True)[:int(len(own) * (1 - LEAST_SHARE)) + 1]}
    return F.arrays_overlap(pairs, F.lit(sorted(telling)))


def notice_shares(pairs: Column, notices: list[tuple[str, list[str]]]) -> Column:
    """Per family, the largest share of a notice whose word pairs are in the passage."""
    share = lambda own: F.size(F.array_intersect(pairs, F.lit(own))) / len(own)
    return F.create_map(*[part for family in FAMILIES[1:] for part in (
        F.lit(family), F.array_max(F.array(*[share(own) for f, own in notices if f == family])))])


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``place``, ``family`` and figures of every licence statement.

    Neighbouring passages of one family are one statement; ``place`` is the line
    on which the passage that holds most of a notice starts. Rows without text
    have none, and rows that repeat both id and text count once.
    """
    lines = paragraphs(docs)
    model, threshold = train(lines)
    notices = notice_pairs(docs.sparkSession)
    paired = lines.select("doc_id", "text_key", "place", word_pairs(F.col("paragraph")).alias("pairs"))
    rows = _hashed(stored(paired.where(may_hold_notice(F.col("pairs"), notices)), "licence-passages"))
    likely = (_families(model, rows).where(F.col("probability") > threshold)
              .select("doc_id", "text_key", "place", "family", "probability",
                      notice_shares(F.col("pairs"), notices).alias("shares"))
              .withColumn("share", F.col("shares")[F.col("family")]))
    # Stored, so that the filter doesn't work out the shares again.
    likely = stored(likely, "likely-licences").where(
        (F.col("share") >= LEAST_SHARE) & (F.col("share") >= F.array_max(F.map_values("shares"))))
    key = ["doc_id", "text_key", "family"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*key).orderBy("place"))
    best = F.max(F.struct("share", "place", "probability")).alias("best")
    return (likely.drop("shares").dropDuplicates([*key, "place"]).withColumn("run", run)
            .groupBy(*key, "run").agg(best)
            .select("doc_id", "text_key", "best.place", "family", "best.probability", "best.share"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence families that it states; none for most."""
    return document_licences(read_corpus(spark, data_dir))


def document_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``families`` and the number of statements, ``n_paragraphs``, of every row.

    Null and empty texts have none. Rows that share an id, or have none, each
    get what their own text states.
    """
    found = find_licences(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.sort_array(F.collect_set("family")).alias("families"),
        F.count(F.lit(1)).alias("n_paragraphs"))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    return rows.join(found, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")),
                     "left").select(
        "doc_id", F.coalesce("families", F.expr("cast(array() as array<string>)")).alias("families"),
        F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"))
