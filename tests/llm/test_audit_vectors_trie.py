"""The filter audit, near-duplicate vectors and the conversation trie against brute force."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from ledgerline.llm import cross_polytope, filter_audit, prefix_trie, queries


@pytest.fixture
def small_blocks(spark):
    """Several partitions and Arrow batches, however few the rows are."""
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_audit_equals_filtering_in_every_order(spark):
    r = random.Random(3)
    rows = [(r.choice(["a", "a", "b", None]), *(r.choice([True, False, None]) for _ in range(4))) for _ in range(200)]
    df = spark.createDataFrame(rows, "src string, x boolean, y boolean, z boolean, good boolean")
    filters = {"X": F.col("x"), "Y": F.col("y"), "Z": F.col("z")}
    got = filter_audit.audit(df, F.col("src"), filters, {"good": F.col("good")}).collect()
    assert len(got) == 3 * 6 * 3
    removed = Counter()
    for part in ("a", "b", ""):
        mine = [dict(zip("sXYZg", row)) for row in rows if (row[0] or "") == part]
        for order in map("".join, itertools.permutations("XYZ")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [x for x in left if x[f]]
                left = [x for x in left if not x[f]]
                removed[part, f] += len(gone)
                row = next(x for x in got if (x.part, x.filter_order, x.step) == (part, order, step))
                fails = [x for x in mine if x[f]]
                only = [x for x in fails if sum(bool(x[c]) for c in "XYZ") == 1]
                assert (row.filter, row.kept, row.removed, row.redundant, row.unique_fails) == (f, len(left), len(gone), len(fails) - len(gone), len(only))
                assert row.good_lost == sum(bool(x["g"]) for x in gone)
    assert all(x.shapley == removed[x.part, x.filter] for x in got)
    assert filter_audit.audit(df.limit(0), F.col("src"), filters, {}).count() == 0


def test_only_later_copies_count_as_copies(spark):
    rows = [(3, "x"), (1, "x"), (1, "x"), (2, "y"), (None, "x"), (None, None), (9, None), (4, "")]
    got = filter_audit.earlier_copies(spark.createDataFrame(rows, "id long, content string"), "id", "content", "copy").collect()
    assert sorted((str(x.id), str(x.content)) for x in got if x.copy) == [("3", "x"), ("9", "None")]


def test_five_filters_over_documents(spark, tmp_path):
    # Made-up documents and labels: each text fails what its comment says.
    texts = ["word", "a b " * 200, None, "# " + " ".join(map(str, range(300))), " ".join(map(str, range(300))), " ".join(map(str, range(300)))]  # A, B, A, D, none, E
    docs = [(i, t, "s") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, None), (5, 0, 1), (5, 0, 1), (77, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {x.step: x for x in queries.filter_losses(spark, str(tmp_path)).where("filter_order = 'ABCDE'").collect()}
    assert [got[i].removed for i in range(1, 6)] == [2, 1, 0, 1, 1] and got[5].kept == 1
    assert (got[1].good_lost, got[5].toxic_lost, got[5].good_lost) == (1, 1, 0)


def _vectors():
    """Random vectors, a chain and a crowd of near copies, exact copies, and rows that take no part."""
    r = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    base = unit(r.normal(size=(60, 16)))
    crowd = unit(base[0] + 0.03 * r.normal(size=(70, 16)))
    chain = [base[1]]
    for _ in range(12):
        chain.append(unit(chain[-1] + 0.045 * r.normal(size=16)))
    vectors = [*(base * r.uniform(0.1, 9, (60, 1))), *crowd, *chain, *[base[2]] * 5]
    rows = [(1000 - i, x.astype("float32").tolist(), i % 2 if 60 <= i < 70 else 0) for i, x in enumerate(vectors)]
    bad = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    return rows, [*((i, x, 0) for i, x in enumerate(bad)), (7, rows[0][1], None), (8, [1.0, 2.0], 0), (9, [1.0, 2.0], 0), (None, [5.0], 0)]


@pytest.mark.parametrize("block", [1024, 8])
def test_near_vectors_equal_brute_force(spark, block):
    rows, odd = _vectors()
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("node", F.lit("x"))
    got = {x.id: (x.n_links, x.component) for x in cross_polytope.near_groups(df, 0.98, block=block).collect()}
    ids, labels = np.array([x[0] for x in rows]), np.array([x[2] for x in rows])
    matrix = np.array([x[1] for x in rows], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    least = ids
    for _ in rows:
        least = np.where(near, least, 2000).min(1)
    assert [got[i] for i in ids.tolist()] == list(zip((near.sum(1) - 1).tolist(), least.tolist()))
    assert [got[i] for i in (0, 1, 2, 3, 4, 7, 8, 9, None)] == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (0, 7), (1, 8), (1, 8), (0, None)]
    assert cross_polytope.near_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_that_differ_in_the_sign_of_zero_are_equal(spark, kind, capsys):
    rows = [(1, [0.0, 1.0], 0), (2, [-0.0, 1.0], 0), (3, [-0.0, 1.0], 1), (2, [0.0, 1.0], 0), (4, [-0.0, -1.0], 0), (5, [0.0, -0.0], 0)]
    groups = cross_polytope.near_groups(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int"))
    assert sorted(map(tuple, groups.collect())) == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5)]
    groups.explain()
    # Rows find their vectors by a sort that compares short hashes before whole vectors.
    assert re.search(r"Join \[h#", capsys.readouterr().out)


def test_small_crowds_are_compared_together(spark, monkeypatch):
    groups, apply = [], GroupedData.applyInArrow

    def counted(self, func, schema):
        groups.append(self.count().count())
        return apply(self, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    one = np.random.default_rng(9).normal(size=(300, 32))
    # Each vector has a near copy of its own label, and both have equals under another label.
    rows = [(1200 * label + 300 * copy + i, (x * (1 + copy) + 0.01 * copy).tolist(), label) for label in (0, 1) for copy in (0, 1) for i, x in enumerate(one)]
    got = {x.id: (x.n_links, x.component) for x in cross_polytope.near_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (1, i - i % 600 + i % 300) for i, _, _ in rows}
    assert len(groups) == 1 and groups[0] < 100


def test_buckets_of_vectors_with_equal_components():
    r = np.random.default_rng(6)
    x = np.vstack([np.eye(32), -np.eye(32), np.full((1, 32), 32**-0.5), r.integers(-1, 2, (200, 32)) + np.eye(32)[0] * 3])
    assert (cross_polytope._smallest(np.abs(x), 5) == np.argsort(np.abs(x), axis=1, kind="stable")[:, :5]).all()
    hadamard = np.array([[1.0]])
    while len(hadamard) < 32:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    signs = r.choice([-1.0, 1.0], (3, 32))
    want = x
    for s in signs:
        want = want * s @ hadamard / np.sqrt(32)
    assert np.allclose(cross_polytope.rotate(x, signs), want, atol=1e-12)


def test_recall_at_the_limit():
    r = np.random.default_rng(5)
    a, b = r.normal(size=(2, 5000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    one, other = (cross_polytope.buckets(x, 4, 4) for x in (a, b))
    met = (one[:, :, :1] == other).any((1, 2)) | (other[:, :, :1] == one).any((1, 2))
    assert met.mean() > 0.998


def _trie(convs: dict[int, list]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda k: [x for x in members if x[: len(k)] == k]
    leaf = lambda k: not any(len(x) == len(k) + 1 for x in below(k))
    rows = []
    for k, who in members.items():
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(k) if x)
        ends = hashlib.sha256(",".join(map(str, sorted(c for c in who if len(convs[c]) == len(k)))).encode()).hexdigest()
        children = sum(len(x) == len(k) + 1 for x in below(k))
        rows.append((len(k), min(who), min(members[k[:-1]]) if k else None, len(who), children, sum(map(leaf, below(k))), saved, ends))
    return sorted(rows, key=str)


def test_trie_equals_brute_force(spark, small_blocks):
    r = random.Random(6)
    # Made-up turns, few enough that many conversations share their openings.
    turns = [("user", "é"), ("user", "hi"), ("assistant", ""), ("", "user")]
    convs = {i: [r.choice(turns[: r.choice([1, 4])]) for _ in range(r.choice([1, 2, 3, 9]))] for i in range(70)}
    convs |= {i: convs[3] for i in range(100, 130)} | {200: [], 201: []}
    rows = [(c, n or None, role or None, text or None, "x") for c, said in convs.items() for n, (role, text) in enumerate(said)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert sorted(map(tuple, prefix_trie.build(df, ids).collect()), key=str) == _trie(convs)
    assert prefix_trie.build(df.limit(0)).count() == 0
    assert [tuple(x)[:7] for x in prefix_trie.build(df.limit(0), ids.where("conv_id = 200")).collect()] == [(0, 200, None, 1, 0, 1, 0)]
