"""Licence statements, on texts made up around the usual notices."""

import random

from riskstream.llm import licences

HEADERS = {
    "gpl": """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */""",
    "lgpl": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "agpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published
# by the Free Software Foundation, either version 3 of the License, or""",
    "mpl": """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    "apache": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.""",
}
NEAR_MISSES = [
    "this license plate is released",
    "the general public is free to use this program of the library",
    "permission to use the pool was granted to any person with a copy of the key",
    "a driving license, version 2",
]


def rows_of(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, place string, family string")


def ordinary(count=60):
    rng = random.Random(2)
    return [" ".join(f"w{rng.randrange(500)}" for _ in range(12)) for _ in range(count)]


def test_wrapped_headers_are_found_and_near_misses_are_not(spark):
    plain = ordinary()
    texts = [*plain, *[f"first line\n\n{header}\n\nint main" for header in HEADERS.values()],
             *NEAR_MISSES, "text\nReleased under the MIT License.\nmore", None, ""]
    docs = rows_of(spark, [(i, t, "own", "own") for i, t in enumerate(texts)])
    found = sorted((r.doc_id, r.place, r.family) for r in licences.find_licences(docs).collect())
    start = len(plain)
    assert found == [*[(start + i, 2, family) for i, family in enumerate(HEADERS)],
                     (start + len(HEADERS) + len(NEAR_MISSES), 1, "mit")]


def test_rows_that_share_an_id_keep_their_own_licences(spark):
    stated, other = "Released under the MIT License.", "Released under the ISC License."
    docs = rows_of(spark, [*[(i, t, None, None) for i, t in enumerate(ordinary())],
                           (99, stated, None, None), (99, "no notice here", None, None),
                           (None, other, None, None), (None, other, None, None), (None, None, None, None)])
    rows = licences.document_licences(docs).where("doc_id = 99 or doc_id is null").collect()
    assert sorted((r.doc_id or 0, r.families, r.n_paragraphs) for r in rows) == [
        (0, [], 0), (0, ["isc"], 1), (0, ["isc"], 1), (99, [], 0), (99, ["mit"], 1)]


def test_no_rows(spark):
    assert licences.document_licences(rows_of(spark, [])).collect() == []
