"""Corpus operators against brute force, on small rows with nulls, ties, repeats and odd texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import fm_index, hashed_suffixes, repetition, simhash
from ledgerline.llm.components import connected
from ledgerline.llm.passages import BYTES, WORDS, akin, with_shared_spans
from ledgerline.llm.rolling import Prefixes, mix
from ledgerline.llm.suffixes import common_prefixes, repeat_lengths, suffix_order

SCHEMA = "doc_id long, text string, verdict string, n_removed string, source string"


def made_up_texts(n: int, seed: int = 0) -> list[tuple]:
    """Texts from few words, with copies, edits, shared passages, repeats and odd white space."""
    r = random.Random(seed)
    word = lambda: r.choice(["the", "a", "Über", "x" * 40, "of", "zwei", "$", "<b>", "né"]) + str(r.randrange(40))
    passages = [" ".join(word() for _ in range(k)) for k in (13, 14, 30, 60)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "a b", "same " * 500, "same " * 700]
    while len(texts) < n:
        kind = r.random()
        if kind < 0.2 and len(texts) > 8:
            words = (r.choice(texts[7:]) or "").split(" ")
            words[r.randrange(len(words))] = word()
            texts.append(" ".join(words))
        elif kind < 0.3 and len(texts) > 8:
            texts.append(r.choice(texts))
        else:
            parts = [word() for _ in range(r.randrange(1, 90))]
            parts.insert(r.randrange(len(parts)), r.choice(passages))
            texts.append(r.choice(["", " ", "\n"]) + r.choice([" ", "  ", "\n", "\x0b"]).join(parts))
    ids = [*range(len(texts))]
    r.shuffle(ids)
    rows = [(i, t, "old", "old", None) for i, t in zip(ids, texts)]
    return [*rows, rows[9], (rows[10][0], "another text under a used id " + passages[2], "old", "old", None), (None, passages[3], "old", "old", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(150), SCHEMA).repartition(5)


def left_over(rows: list, units, window: int) -> list[tuple]:
    """(id, units removed, units left) of each row, by looking up every window."""
    key = lambda i: 2**63 if i is None else i
    first: dict = {}
    for i, text, *_ in rows:
        u = units(text)
        for j in range(len(u) - window + 1):
            w = tuple(u[j : j + window])
            first[w] = min(first.get(w, 2**63), key(i))
    out = []
    for i, text, *_ in rows:
        u = units(text)
        gone = set()
        for j in range(len(u) - window + 1):
            if first[tuple(u[j : j + window])] < key(i):
                gone.update(range(j, j + window))
        out.append((i, len(gone), [x for j, x in enumerate(u) if j not in gone]))
    return out


def words(text):
    return (text or "").encode().split()


def in_order(rows):
    return sorted(rows, key=lambda x: (x[0] is None, *map(str, x)))


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rows = made_up_texts(150, seed)
    found = fm_index.remove_repeats(spark.createDataFrame(rows, SCHEMA), window=13)
    assert found.columns == ["doc_id", "text", "verdict", "source", "n_removed"]
    got = [(x.doc_id, x.n_removed, words(x.text)) for x in found.collect()]
    assert in_order(got) == in_order(left_over(rows, words, 13))


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings(spark, seed):
    rows = made_up_texts(120, seed)
    got = hashed_suffixes.remove_repeats(spark.createDataFrame(rows, SCHEMA), window=50).collect()
    want = left_over(rows, lambda t: (t or "").encode(), 50)
    assert in_order([(x.doc_id, x.n_removed, bytes(x.kept)) for x in got]) == in_order([(i, n, bytes(x)) for i, n, x in want])


def test_many_texts_without_an_id(spark):
    r = random.Random(3)
    passages = [" ".join(f"p{k}w{i}" for i in range(13 + k)) for k in range(40)]
    rows = [(k, x, "", "", None) for k, x in enumerate(passages)]
    rows += [(None, " ".join([f"n{i}"] * r.randrange(1, 30) + [r.choice(passages), f"m{i}"]), "", "", None) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(x.doc_id, x.n_removed, words(x.text)) for x in fm_index.remove_repeats(df).collect()]
    assert in_order(got) == in_order(left_over(rows, words, 13))


@pytest.mark.parametrize(("unit", "search", "window", "gram"), [(WORDS, fm_index.earliest, 13, 5), (BYTES, hashed_suffixes.earliest, 50, 16)])
def test_crowded_anchors_are_split_without_a_change(spark, unit, search, window, gram):
    """Made-up texts that share one passage amid different words, so that its border anchors have many segments."""
    r = random.Random(5)
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"{r.choice('abc')} start{i} {passage} tail{i % 7} end{i % 50} last{i}", "", "", None) for i in range(300)]
    df = spark.createDataFrame([*rows, rows[7], (None, rows[8][1], "", "", None)], SCHEMA)

    def covered(crowd: int) -> list:
        found = with_shared_spans(df, unit, search, window, gram, "doc_id", "text", crowd=crowd)
        places = lambda x: sorted({i for s in x.spans or [] for i in range(s.start, s.end)})
        return sorted((x.row.doc_id is None, x.row.doc_id or 0, places(x)) for x in found.collect())

    whole = covered(10**9)
    assert sum(bool(x[2]) for x in whole) >= 300
    assert covered(3) == whole == covered(0)


def test_segments_that_share_only_their_anchor_are_not_compared():
    r = np.random.default_rng(4)
    gram = b"an anchor's gram"
    around = r.integers(97, 123, (40, 2, 34), np.uint8)
    around[7, 0, -17:] = around[3, 0, -17:]  # these windows may be equal to the left of the anchor,
    around[8, 1, :17] = around[5, 1, :17]  # these to its right,
    around[9, 1, :17] = [*around[6, 1, :16], 0]  # and these share too little for a window
    pieces = pa.array([a.tobytes() + gram + b.tobytes() for a, b in around], pa.binary())
    anchor = mix(Prefixes(np.frombuffer(gram, np.uint8).astype(np.uint64)).grams(16)).view(np.int64)
    assert np.flatnonzero(akin(pieces, np.repeat(anchor, 40), BYTES, 50, 16)).tolist() == [3, 5, 7, 8]


def test_hot_anchor_over_many_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        passage = " ".join(f"w{i}" for i in range(20))
        rows = [(i, f"{passage} tail{i % 7} end{i}", "", "", None) for i in range(60)]
        got = fm_index.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
        assert in_order([(x.doc_id, x.n_removed, words(x.text)) for x in got]) == in_order(left_over(rows, words, 13))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_near_duplicates(docs):
    got = simhash.near_duplicates(docs, shingle=3, distance=3).collect()
    prints = [int(x.fp) & (2**64 - 1) for x in got]
    group = list(range(len(got)))
    for _ in got:
        for a in range(len(got)):
            for b in range(a):
                if group[a] != group[b] and ((prints[a] ^ prints[b]).bit_count() <= 3 or got[a].id == got[b].id and got[a].fp == got[b].fp):
                    old, new = group[a], group[b]
                    group = [new if g == old else g for g in group]
        break
    least = {g: min(x.id for x, h in zip(got, group) if h == g and x.id is not None) for g in set(group) if any(x.id is not None for x, h in zip(got, group) if h == g)}
    assert all(x.component == least.get(g) for x, g in zip(got, group))


def test_one_row_of_each_group_is_kept(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcde")
    rows = [(5, a), (5, b), (3, a), (7, c), (7, c), (None, d), (None, d), (None, e), (None, b), (9, e)]
    got = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert got.columns == ["doc_id", "text"]
    assert in_order(map(tuple, got.collect())) == in_order([(3, a), (5, b), (7, c), (9, e), (None, d)])


def test_fingerprint_counts_bits_of_shingles():
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in (b"a b c", b"b c a", b"c a b", b"a b c")]
    want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("A b\tC a  b c", 3) & (2**64 - 1) == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_crowded_cells_keep_all_connected():
    r = np.random.default_rng(0)
    center = r.integers(0, 2**63, 40)
    fps = np.unique(np.concatenate([c ^ np.array([1 << int(b) | 1 << int(d) for b, d in r.integers(0, 60, (30, 2))]) for c in center]))
    cells = np.zeros(len(fps), np.int64)
    find = lambda links: {frozenset(g) for g in groups(links)}

    def groups(links):
        of = {int(x): {int(x)} for x in fps}
        for a, b in zip(*links):
            if of[int(a)] is not of[int(b)]:
                of[int(a)] |= of[int(b)]
                for x in of[int(b)]:
                    of[x] = of[int(a)]
        return of.values()

    one, other = simhash.cell_links(cells, fps, np.ones(len(fps), bool), 3, crowd=64), simhash.cell_links(cells, fps, np.ones(len(fps), bool), 3, crowd=10**6)
    assert find(one) == find(other) and len(one[0]) < len(other[0])


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 205), (205, 201), (7, 7)], "a long, b long")
    got = {x.node: x.root for x in connected(edges).collect()}
    assert {i: got.get(i, 0) for i in range(101)} == dict.fromkeys(range(101), 0) and got[205] == got[201] == 200


def test_suffix_arrays():
    r = random.Random(0)
    for _ in range(200):
        keys = [r.randrange(3) for _ in range(r.randrange(1, 30))]
        order, ranks = suffix_order(np.array(keys))
        assert order.tolist() == sorted(range(len(keys)), key=lambda i: keys[i:])
        common = lambda i, j: next((k for k in range(len(keys)) if keys[i : i + k + 1] != keys[j : j + k + 1] or max(i, j) + k >= len(keys)), 0)
        want = [max((common(i, j) for j in range(len(keys)) if j != i), default=0) for i in range(len(keys))]
        assert repeat_lengths(order, common_prefixes(order, ranks, 1)).tolist() == want


def test_quality_measures(docs):
    for x in repetition.judge(docs).collect():
        w, v, text = (x.text or "").encode().split(), x.verdict, x.text or ""
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        seen = Counter(windows)
        again = {j for i, y in enumerate(windows) if seen[y] > 1 for j in range(i, i + 3)}
        lines = [y for y in text.split("\n") if y.encode().split()]
        assert (v.n_words, v.word_chars, v.n_repeat_words) == (len(w), sum(len(y.decode()) for y in w), len(again))
        assert (v.n_symbols, v.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert v.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and not (v.kept and v.base_failed)


def test_long_repeats_reject_a_text(spark):
    new = lambda name, n: [f"{name}{i}" for i in range(n)]
    chapter, passage, line = new("b", 300), new("c", 135), new("d", 12)
    texts = {
        "a chapter twice": chapter + new("a", 900) + chapter,
        "a passage twice": passage + new("a", 330) + passage,
        "a phrase over and over": new("a", 500) + ["buy", "it", "now"] * 30,
        "a line twice": line + new("a", 300) + line,
        "a sentence twice in a short text": new("d", 10) + new("a", 35) + new("d", 10),
        "a long chapter twice in a book": new("e", 1001) + new("a", 30000) + new("e", 1001),
        "no repeats": new("a", 600),
    }
    df = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id string, text string")
    kept = lambda **limits: {x.doc_id for x in repetition.judge(df, rules=repetition.Rules(**limits)).where("verdict.kept").collect()}
    assert not repetition.judge(df).where("verdict.base_failed").count()
    bad = {"a chapter twice", "a passage twice", "a phrase over and over"}
    assert kept() == set(texts) - bad
    loose = {"most_long_repeat_share": 1, "longest_repeat_share": 1}
    assert kept(**loose) == set(texts)
    assert kept(**loose | {"most_long_repeat_share": 0.3}) == set(texts) - {"a chapter twice", "a passage twice"}


@pytest.mark.parametrize("run", [fm_index.remove_repeats, hashed_suffixes.remove_repeats, simhash.near_duplicates, simhash.keep_first, repetition.judge])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_kept_bytes_have_a_stable_digest(docs):
    one, two = (hashed_suffixes.remove_repeats(docs.repartition(n)).select("doc_id", F.sha2("kept", 256)).collect() for n in (1, 7))
    assert in_order(map(tuple, one)) == in_order(map(tuple, two)) and len(one[0][1]) == len(hashlib.sha256().hexdigest())
