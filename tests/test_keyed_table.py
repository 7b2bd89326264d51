"""Keyed tables: queried by name after each upsert, through replays, merges and crashes."""

from decimal import Decimal

import pytest

from ledgerline.schemas import REWARDS
from ledgerline.sources.keyed import ADD, KeyedTable, newest
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming import pipelines as P


def _rows(spark, *rows):
    return spark.createDataFrame([(k, Decimal(a), Decimal(r)) for k, a, r in rows], "CustomerCardNo string, total_amount decimal(28,2), total_rewards decimal(30,4)")


@pytest.fixture
def space(spark):
    return TableSpace.fresh(spark, "keyed_test")


def _table(spark, space, merge_after=3):
    start = spark.createDataFrame([("A", Decimal(1), None), ("A", Decimal(2), Decimal(0)), (None, Decimal(5), Decimal(1))], REWARDS)
    table = P.rewards_target(spark, space, start)
    table.merge_after = merge_after
    return table


def _named(spark, space):
    return sorted(((r.CustomerCardNo, float(r.total_amount)) for r in spark.table(space.table(P.REWARDS_TABLE)).collect()), key=str)


def test_each_batch_shows_in_the_named_table_once(spark, space):
    total = {"A": 0, "B": 0, None: 0}
    for batch in range(8):
        key = ["A", "B", None][batch % 3]
        total[key] += batch + 1
        for _ in range(2):  # the second time is a replay, through a table opened anew
            _table(spark, space).upsert(_rows(spark, (key, batch + 1, "0.0040")), "add", "s1", batch)
        want = [("A", 1 + total["A"]), ("A", 2 + total["A"]), (None, 5 + total[None])] + ([("B", total["B"])] if batch else [])
        assert _named(spark, space) == sorted(((k, float(v)) for k, v in want), key=str)
    assert len(_table(spark, space)._version(spark)[1]) <= 4
    rewards = {r.CustomerCardNo: r.total_rewards for r in spark.table(space.table(P.REWARDS_TABLE)).collect()}
    assert rewards["B"] == Decimal("0.01")  # three times 0.0040, rounded once


def test_a_new_stream_and_another_kind_change_what_is_there(spark, space):
    table = _table(spark, space)
    table.upsert(_rows(spark, ("A", 10, 1)), "add", "s1", 0)
    table.upsert(_rows(spark, ("A", 10, 1)), "add", "s2", 0)  # batch 0 of a stream with a new checkpoint
    assert _named(spark, space) == [("A", 21.0), ("A", 22.0), (None, 5.0)]
    table.upsert(_rows(spark, ("A", 7, 1), ("N", 1, 1)), "replace", "s2", 1)
    table.upsert(_rows(spark, ("A", 1, 1)), "add", "s2", 2)
    table.upsert(_rows(spark, ("A", 99, 1)), "add", "s1", 0)  # replayed long after
    assert _named(spark, space) == [("A", 8.0), ("A", 8.0), ("N", 1.0), (None, 5.0)]


def test_a_crash_before_the_switch_leaves_the_version_before(spark, space, monkeypatch):
    table = _table(spark, space, merge_after=1)
    table.upsert(_rows(spark, ("A", 10, 1)), "add", "s1", 0)
    before = _named(spark, space)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(KeyedTable, "_switch", lambda *a: (_ for _ in ()).throw(RuntimeError("made up for the test")))
        table.upsert(_rows(spark, ("A", 10, 1)), "add", "s1", 1)
    assert _named(spark, space) == before
    table.upsert(_rows(spark, ("A", 10, 1)), "add", "s1", 1)
    assert _named(spark, space) == [("A", 21.0), ("A", 22.0), (None, 5.0)]


def test_older_versions_that_come_later_do_not_win(spark, space):
    columns = {"at": ("int", "int"), "what": ("string", "string"), "n": ("bigint", "bigint")}
    table = KeyedTable(spark, space, "latest", "id", columns, {"newest": {"at": newest("at"), "what": newest("at"), "n": ADD}}, merge_after=2)
    for i, (at, what) in enumerate([(5, "new"), (3, "old"), (7, None), (6, "older"), (1, "oldest")]):
        table.upsert(spark.createDataFrame([("x", at, what, 1)], "id string, at int, what string, n long"), "newest", "s", i)
    assert [tuple(r) for r in table.read(spark).collect()] == [("x", 7, None, 5)]
