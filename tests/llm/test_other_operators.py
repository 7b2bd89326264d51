"""Mixing, packing, vectors, chats, licences and pages against brute force or exact round trips."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import chat, curriculum, licenses, packing, site_trees, vantage


def test_targets_follow_weights_and_limits(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 10)] * 300 + [("b", 10)] * 20 + [("c", 5)] * 30 + [(None, 7)] * 40 + [("c", 0)])]
    df = spark.createDataFrame(rows, "doc_id long, source string, n long")
    got = curriculum.assign(df, F.col("n")).select("row.*", "target", "source_size", "taken", "positions").collect()
    sizes = {"a": 3000, "b": 200, "c": 150, None: 280}
    weight, left = {"a": 1, "b": 2, "c": 3, None: 1}, dict(sizes)
    target, total = {}, sum(sizes.values())
    while left:  # share out, stop what is above its limit, and share its excess again
        level = (total - sum(target.values())) / sum(weight[s] for s in left)
        over = [s for s in left if weight[s] * level > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] for s in over} or {s: weight[s] * level for s in left}
        left = {s: n for s, n in left.items() if s not in target}
    for s in sizes:
        mine = [x for x in got if x.source == s]
        assert {round(x.target, 6) for x in mine} == {round(target[s], 6)} and {x.source_size for x in mine} == {sizes[s]}
        assert abs(sum(x.taken for x in mine) - target[s]) <= 10
    assert all(x.taken <= 3 * x.n and x.taken == x.n * len(x.positions) and all(0 <= p <= 1 for p in x.positions) for x in got)


def test_positions_follow_the_schedule(spark):
    df = spark.createDataFrame([(i, "a", 1) for i in range(4000)], "doc_id long, source string, n long")
    got = curriculum.assign(df, F.col("n"), weights=(1,), schedules=((0, 2),)).select(F.explode("positions")).collect()
    early = sum(x[0] < 0.5 for x in got) / len(got)
    assert abs(early - 0.25) < 0.01  # the integral of 2t up to one half
    order = [x.doc_id for x in curriculum.mixed(df, F.col("n")).collect()]
    assert sorted(order) == list(range(4000)) and order != sorted(order)


def test_boundaries_are_optimal():
    r = random.Random(1)
    for _ in range(30):
        counts = np.array([0] + [r.randrange(4) for _ in range(9)])
        lengths = [i for i, n in enumerate(counts) if n]
        if not lengths:
            continue
        padding = lambda ends: sum(n * (min(e for e in ends if e >= i) - i) for i, n in enumerate(counts) if n)
        k = min(3, len(lengths))
        best = min(padding(c) for c in itertools.combinations(lengths, k) if c[-1] == lengths[-1])
        assert padding(packing.best_boundaries(counts, 3)) == best


def test_batches_hold_every_token_once(spark):
    sizes = [None, 0, 1, 1, 100, 101, 250, 2048, *range(2, 60)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "doc_id long, n long").withColumn("n", F.coalesce("n", F.lit(0)))
    got = packing.pack(packing.spans(df, F.col("n"), 100), *packing.shuffled("doc_id"), longest=100, buckets=4, budget=300).select("row.*", "start", "length", "bucket", "batch", "slot").collect()
    for i, n in enumerate(sizes):
        assert sorted(t for x in got if x.doc_id == i for t in range(x.start, x.start + x.length)) == list(range(n or 0))
    batches = {}
    for x in got:
        if x.length:
            assert x.length <= x.bucket
            batches.setdefault((x.bucket, x.batch), []).append(x.slot)
    assert all(sorted(s) == list(range(len(s))) and b * len(s) <= 300 for (b, _), s in batches.items())


def test_batches_do_not_depend_on_the_partitioning(spark):
    r = random.Random(5)
    rows = [(r.choice([None, 1, 2, 3]), r.randrange(1, 40)) for _ in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, n long")
    runs = [packing.pack(packing.spans(df.repartition(n), F.col("n"), 20), *packing.shuffled("doc_id", "n"), longest=20, budget=60).collect() for n in (1, 6)]
    one, two = (Counter(map(str, x)) for x in runs)
    assert one == two and sum(one.values()) > 500
    places = [(x.bucket, x.batch, x.slot) for x in runs[0]]
    assert len(set(places)) == len(places)


def test_pieces_joined_together_are_the_text(spark):
    r = random.Random(3)
    code = "def f(x):\n\tif x:\n        return  'ä\u00a0b'\r\n\x0b"
    texts = [None, "", " \n ", "one", "  lead", code * 50, *("".join(r.choices("ab é\n\t", k=r.randrange(300))) for _ in range(200))]
    df = spark.createDataFrame(list(enumerate(texts)), "length long, text string")
    got = {}
    for x in sorted(packing.cut(df, longest=7).collect(), key=lambda x: (x.row.length, x.piece)):
        got.setdefault(x.row.length, []).append((x.piece, x.length, x.text))
    for i, text in enumerate(texts):
        pieces, lengths, parts = zip(*got[i])
        assert pieces == tuple(range(len(pieces))) and (parts == (None,) if text is None else "".join(parts) == text)
        assert sum(lengths) == len((text or "").encode().split()) and set(lengths[:-1]) <= {7} and lengths[-1] <= 7
        assert all(n == len((p or "").encode().split()) for n, p in zip(lengths, parts))


def test_a_very_long_text_is_cut_lazily():
    text = b"word\n" * 5_000_000
    cuts = packing.cut_text(text, 2048)
    assert next(cuts) == (2048, b"word\n" * 2048)
    assert sum(n for n, _ in cuts) == 5_000_000 - 2048


def test_nearest_vectors(spark):
    r = np.random.default_rng(2)
    vectors = (r.normal(size=(900, 8)) * r.uniform(0.1, 3, (900, 1))).astype("float32").tolist()
    rows = [(i, v) for i, v in enumerate([*vectors, *[vectors[5]] * 60, None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vantage.nearest(df, F.col("vec_id") % 20 == 0, k=20, shard=300, block=20).collect()
    matrix = np.array([*vectors, *[vectors[5]] * 60])
    for q in range(0, len(matrix), 20):
        scores = np.einsum("d,nd->n", matrix[q], matrix)
        want = [i for i in np.lexsort((np.arange(len(matrix)), -scores)).tolist() if i != q][:20]
        mine = sorted((x for x in got if x.query_id == q), key=lambda x: x.rank)
        assert [x.id for x in mine] == want and np.allclose([x.score for x in mine], scores[want], rtol=1e-12)
    assert {x.query_id for x in got} == set(range(0, len(matrix), 20))


def test_vectors_with_odd_components_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    odd = [[], [-0.0, 0.0], [1.0, None], [None, 0.0], [1.0, nan], [nan, nan], [-inf, 1.0], [1.0, inf]]
    rows = [(1, [0.0, -2.0]), (2, [-1.0, -1.0]), (2, [0.0, -1.0]), (None, [1.0, 1.0]), *((10 + i, x) for i, x in enumerate(odd))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(x) for x in vantage.nearest(df, F.when(F.col("vec_id") != 3, True), k=3).collect())
    assert got == [(1, 1, 2, 2.0), (1, 2, 2, 2.0), (2, 1, 1, 2.0), (2, 2, 1, 2.0)]
    assert vantage.nearest(df.where("vec_id > 2"), F.lit(True)).count() == 0


def test_regions_are_counted_as_vectors_are_placed():
    vectors = np.random.default_rng(8).normal(size=(500, 4))
    layout = vantage.Layout({4: vantage.Regions(vectors[:100], float((vectors**2).sum(1).max()), 2)}, {})
    lists = pa.array([*vectors.tolist(), [1.0], [2.0]], pa.list_(pa.float64()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(502)), lists, pa.array(range(502))], ["id", "v", "h"])
    placed = pa.Table.from_batches(layout.place(True)([batch])).group_by(["width", "region"]).aggregate([("id", "count")])
    counted = pa.Table.from_batches(layout.count([batch]))
    assert counted.num_rows == 5 and sorted(zip(*counted.to_pydict().values())) == sorted(zip(*placed.select(["width", "region", "id_count"]).to_pydict().values()))


def test_queries_share_their_visits_to_the_leaves_of_a_tree():
    class Reads:
        def __init__(self, vectors):
            self.vectors, self.n = vectors, 0

        def __getitem__(self, rows):
            self.n += 1
            return self.vectors[rows]

    vectors = np.random.default_rng(7).normal(size=(16 * vantage.LEAF, 64))
    ids = np.arange(len(vectors))
    tree = vantage.Tree(ids, vectors)
    tree.vectors = reads = Reads(vectors)
    found, scores = tree.search(ids[::4], vectors[::4], 5)
    exact = np.einsum("qd,nd->qn", vectors[::4], vectors)
    exact[ids[::4, None] == ids] = -np.inf
    best = np.argsort(-exact, axis=1)[:, :5]
    assert (found == best).all() and (scores == np.take_along_axis(exact, best, 1)).all()
    # At each of the four levels, the two sides take at most three visits.
    assert 16 <= reads.n <= 3**4


def test_queries_visit_only_regions_that_may_hold_nearer_vectors():
    r = np.random.default_rng(3)
    centres = r.normal(size=(64, 16)) * 3
    vectors = np.repeat(centres, 100, axis=0) + r.normal(size=(6400, 16)) * 0.1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    regions = vantage.Regions(vectors[::5], float(np.einsum("nd,nd->n", vectors, vectors).max()), 5)
    of, scores = regions.of(vectors), vectors[::50] @ vectors.T
    least = np.sort(scores, axis=1)[:, -20]
    may = regions.open(vectors[::50], least)
    assert all(may[q, of[scores[q] >= least[q]]].all() for q in range(len(may)))
    assert np.bincount(of).min() > 0 and may.mean() < 0.2


PIECES = st.sampled_from(["<|turn|>", "<|text|>", "<|end|>", "<", "|", "end|>", "\\", "</s>", "[INST]", "[", "/INST]", "<\\|end|>", "\n", "é", "ok "])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<|end|>"]), st.lists(PIECES).map("".join)), max_size=4))
def test_chats_are_read_back_exactly(turns):
    t = chat.Template()
    formatted = "".join(text for role, x in turns for text, _ in t.segments(role, x))
    assert t.parse(formatted) == turns
    assert all(c not in t.escape(x) for _, x in turns for c in (t.begin, t.middle, t.end, *t.reserved))


def test_chat_order_and_loss(spark):
    # Made-up conversations.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes</s>"), (2, 0, "assistant", None), (2, 1, None, "x"), (3, None, "user", "a"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {x.conv_id: x for x in chat.read_back(chat.format_turns(df)).collect()}
    assert [got[i].n_turns for i in (1, 2, 3)] == [2, 2, 3] and [got[i].loss_chars for i in (1, 2, 3)] == [7, 0, 2]
    assert [got[i].error for i in (1, 2, 3)] == [None, "assistant after the start", "assistant after assistant"]


def test_licences_are_found_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/x.py", "nothing here"),
        ("a/b/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0 (the rest)"),
        ("a/y.py", "print"),
        ("z.py", "a licence is a fine thing"),
        ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3."),
        (None, None),
        ("a/b/c/x.py", "nothing here"),
        ("a/v/COPYING", "You may look at this, but not touch it."),
        ("a/v/w/x.c", "int main"),
        ("a/license.py", "not a licence file"),
    ]
    got = [(x.row.path, x.license, x.origin) for x in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()]
    want = [
        ("a/LICENSE", "MIT", "notice"), ("a/b/LICENSE.txt", "Apache-2.0", "notice"), ("a/b/c/x.py", "Apache-2.0", "folder"), ("a/b/c/x.py", "Apache-2.0", "folder"),
        ("a/b/own.py", "GPL-3.0", "notice"), ("a/y.py", "MIT", "folder"), ("z.py", None, None), (None, None, None),
        ("a/v/COPYING", "unknown", "folder"), ("a/v/w/x.c", "unknown", "folder"), ("a/license.py", "MIT", "folder"),
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


# Headers as projects write them, with made-up names.
GNU_HEADER = """ * This file is part of Foo. Copyright (C) 2012-2019 A. Person <a@example.org>. All rights reserved.
 * Foo is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by the
 * Free Software Foundation; either version {1} of the License, or (at your option) any later version.
 * Foo is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {0} for more details."""
CONDITIONS = """ * Copyright (c) 2015, Foo Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met: * Redistributions of source code must retain the above copyright notice, this list of
 * conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice,
 * this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
 * distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
 * PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER BE LIABLE FOR ANY DAMAGES"""
HEADERS = {
    "GPL-2.0": GNU_HEADER.format("General Public License", 2),
    "GPL-3.0": GNU_HEADER.format("General Public License", 3),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public License", 2.1),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public License", 3),
    "AGPL-3.0": GNU_HEADER.format("Affero General Public License", 3),
    "BSD-2-Clause": CONDITIONS.format(""),
    "BSD-3-Clause": CONDITIONS.format("* Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "),
    "Apache-2.0": """# Copyright 2020 The Foo Authors. All Rights Reserved.
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.""",
    "MIT": """Copyright (c) 2011 Foo
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to do so""",
    "ISC": """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "Proprietary": "// Copyright 2020 Foo. All rights reserved.",
    None: "// This tool prints the license of each file and the version of its software.",
}


@pytest.mark.parametrize("others", [0, 3000])
def test_standard_headers(spark, others):
    code = "\nfor (i = 0; i < n; i++) { total += values[i]; }\n" * 20
    rows = [(f"{k}.c", "#!/bin/x\n" + v + code) for k, v in HEADERS.items()] + [(f"x/{i}.c", f"the value of this function is {i} or {i % 7} and the name") for i in range(others)]
    found = licenses.scan(spark.createDataFrame(rows, "path string, text string")).where("row.path NOT LIKE 'x/%'").collect()
    assert {x.row.path: x.license for x in found} == {f"{k}.c": k for k in HEADERS}


def test_similarity_is_the_largest_cosine():
    r = random.Random(8)
    for _ in range(200):
        template, text = (" ".join(r.choices("abcdefgh", k=n)) for n in (r.randrange(20, 30), r.randrange(1, 60)))
        m = licenses.Matcher({"X": (template,)}, 50, {x.encode(): r.randrange(1, 50) for x in "abcdef"}, 0.7)
        size, words, b = len(template.split()), text.encode().split(), m.vector(template.encode().split())
        norm = lambda v: math.sqrt(sum(w * w for w in v.values()))
        stretches = [m.vector(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
        best = max(sum(w * b.get(x, 0) for x, w in a.items()) / norm(a) / norm(b) for a in stretches)
        assert m.best(text.encode()) == (("X", pytest.approx(best)) if best >= 0.7 else (None, 0.0))


PAGE = """<!DOCTYPE html><head><title>t</title><style>p{}</style><body><header>Site</header><nav><ul><li>Home</ul></nav>
<script>var t="</p>";</script><article class=post><header><h1>Title &amp; more</h1></header><p>One<b> two<br>three  four<p>five &lt;b&gt; <!-- no -->six
<div class="share-box">Share</div><aside>Also</aside><form>Mail <input></form><ul><li>x<li>y</ul></article><div id='comments'><p>First!</div><footer>&copy;"""


def test_page_text():
    assert site_trees.main_text(PAGE) == "Title & more\nOne two three four\nfive <b> six\nx\ny"
    assert site_trees.main_text(None) == site_trees.main_text("") == ""


STORY = "<p>The story is told here, in one long line.</p>"
CARD = "<article>More</article>"
#: A reader's comment, made up for the tests, and longer than the story.
COMMENT = "Nice! But this goes on for much too long to be the story of this page, really."


@pytest.mark.parametrize(
    "page",
    [
        f'<html class="cookie-consent"><body class="has-sidebar"><article>{STORY}</article>',
        f'<body><div class="content no-sidebar"><article>{STORY}</article></div>',
        f'<body><div class="content no-sidebar">{STORY}</div>',
        f'<body><div class="sidebar-layout"><article>{STORY}</article></div><div>Call us</div>',
        f'<body><div class="sidebar-layout"><main class="widget">{STORY}</main></div><div>Call us</div>',
        f"<body><!-- <article> --><script>'<article>'</script><div>{STORY}</div>",
        f"<body><main>{STORY}</main><aside>{CARD}</aside>",
        f"<body><main>{STORY}</main><section>{CARD}</section>",
        f"<body><div>{STORY}</div><div class=related>{CARD}</div>",
        f"<body><article></article><main> </main><div>{STORY}</div>",
        f'<body><article class="post category-reviews">{STORY}</article>',
        f'<body><article class="post tag-social-media">{STORY}</article>',
        f'<body><article><div class="entry-content banner-ad-free">{STORY}</div></article>',
        f'<body><article><div class="entry-content ad-layout">{STORY}</div></article>',
        f"<body><form><nav>Home</nav><main><article>{STORY}</article></main></form>",
        f"<body><form><nav>Home</nav><div>{STORY}</div></form>",
        f"<body><article>{STORY}<article class=comment>{COMMENT}</article></article>",
        f'<body><article>{STORY}<section class="comment-list">{COMMENT}</section></article>',
        f"<body><article>{STORY}<form><p>Write to us</form></article><form>Search<p>all</form>",
    ],
)
def test_main_text_is_found_wherever_it_is(page):
    assert site_trees.main_text(page) == "The story is told here, in one long line."


def test_deep_pages_take_linear_time():
    assert site_trees.main_text("<div>" * 50000 + "</p>" * 50000 + "x") == "x"
    texts = site_trees.main_text("<div>a" * 50000)
    assert texts == "\n".join("a" * 50000)


def _texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {x.row.page_id: x.text for x in site_trees.extract(pages).collect()}


@pytest.mark.parametrize("n, templates", [(2, 1), (9, 1), (20, 1), (60, 6)])
def test_site_trees_drop_what_all_pages_share(spark, n, templates):
    page = lambda i: f"<body><div class=top{'abcdef'[i % templates]}>Our site</div><div class=text><p>Story {i} begins.</p><p>It ends {i * i}.</p></div><div>Call us</div></body>"
    rows = [(i, f"https://A.example.org/{i}", page(i)) for i in range(n)] + [(99, None, page(99)), (100, "https://a.example.org/n", None)]
    got = _texts(spark, rows)
    assert all(got[i] == f"Story {i} begins.\nIt ends {i * i}." for i in range(n))
    assert got[99].startswith("Our site\nStory 99") and got[100] == ""


def test_shared_headings_of_articles_and_copies_stay(spark):
    recipe = lambda i: f"<body><div>Our site</div><article><h2>Ingredients</h2><p>{i} eggs</p></article>"
    copy = lambda i: f"<body><div class=post-{i}>One long story under many addresses</div><i>{i}</i>"
    rows = [(i, "http://a.example/", recipe(i)) for i in range(12)] + [(i, "http://b.example/", copy(i)) for i in range(20, 23)]
    got = _texts(spark, rows)
    assert got[3] == "Ingredients\n3 eggs" and got[21] == "One long story under many addresses\n21"


def test_articles_lose_what_all_pages_share(spark):
    # Made-up pages whose articles end with an invitation that no class name gives away.
    page = lambda i: f"<body><article><h1>News</h1><p>Story {i}, told at some length.</p><div class=x>Call us now</div></article>"
    got = _texts(spark, [(i, "http://a.example/", page(i)) for i in range(5)])
    assert got[2] == "News\nStory 2, told at some length."


def test_importance_is_the_entropy_of_what_nodes_hold(spark):
    rng = random.Random(5)
    pages = [f"<body><div class=a>{rng.choice('xyz')}</div><div class=b><p>{rng.choice('uv')}</p>{'<ul><li>w</ul>' * rng.randrange(2)}</div>" for _ in range(30)]
    found = [site_trees.features(site_trees.parse(x)) for x in pages]
    names = ["page", "paths", "contents", "styles", "host"]
    rows = [(i, *([x[k] for x in nodes] for k in (0, 2, 3)), "h") for i, nodes in enumerate(found)]
    got = {x.path: x.importance for x in site_trees.importance(spark.createDataFrame(rows, names)).collect()}
    held = {}
    for nodes in found:
        for path, _, content, style in nodes[1:]:
            if content:
                held.setdefault(path, []).append((content, style))
    assert got.keys() == held.keys()
    for path, both in held.items():
        entropy = lambda values: -sum(c / len(values) * math.log(c / len(values), len(values)) for c in Counter(values).values()) if len(values) > 1 else 1.0
        assert got[path] == pytest.approx(max(map(entropy, zip(*both))))


@pytest.mark.parametrize(
    "run, schema",
    [
        (lambda d: curriculum.mixed(d, F.col("n")), "doc_id long, source string, n long"),
        (lambda d: packing.pack(packing.spans(d, F.col("n")), *packing.shuffled("doc_id")), "doc_id long, n long"),
        (lambda d: vantage.nearest(d, F.lit(True)), "vec_id long, embedding array<float>"),
        (lambda d: chat.read_back(chat.format_turns(d)), "conv_id long, turn long, role string, text string"),
        (licenses.scan, "path string, text string"),
        (site_trees.extract, "page_id long, url string, html string"),
    ],
)
def test_empty_tables(spark, run, schema):
    assert run(spark.createDataFrame([], schema)).count() == 0
