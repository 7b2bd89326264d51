"""Tables whose files are merged or rewritten under live streams."""

import pytest
from ledgerline.sources.merging import MergingTable
from ledgerline.sources.tables import TableSpace
from ledgerline.streaming.control import drain, for_each_batch


def _append(spark, table, source, numbers):
    """Let numbers arrive and run a stream that writes them to the table."""
    spark.createDataFrame([(n, "x" * 50) for n in numbers], "n long, s string").coalesce(1).write.mode("append").parquet(source)
    drain(for_each_batch(spark.readStream.schema("n long, s string").parquet(source), table.write, f"{source}_checkpoint", mode="append"))


def _seen(spark, table, space):
    """All rows that a stream reading the table has taken so far."""
    drain(table.stream(spark).select("n").writeStream.format("parquet").option("checkpointLocation", space.checkpoint("seen")).trigger(availableNow=True).start(space.path("seen")))
    return sorted(r.n for r in spark.read.parquet(space.path("seen")).collect())


def _named(spark, table):
    return sorted(r.n for r in spark.table(table.name).collect())


def test_merged_and_rewritten_rows_are_not_new_to_streams(spark):
    space = TableSpace.fresh(spark, "merging")
    table, source = MergingTable(spark, space, "numbers", "n long, s string"), space.path("source")
    table.merge(spark)
    assert _named(spark, table) == []
    for i in range(3):
        _append(spark, table, source, range(10 * i, 10 * i + 10))
        assert _seen(spark, table, space) == _named(spark, table) == list(range(10 * i + 10))
        table.merge(spark)
        table.merge(spark)  # nothing new
        assert _named(spark, table) == list(range(10 * i + 10))
    assert len(table._version(spark)[0]) == 3
    assert table.rewrite(spark, lambda rows: rows.where("n % 2 = 0")) == []
    assert _named(spark, table) == list(range(0, 30, 2))
    _append(spark, table, source, [100])
    assert _seen(spark, table, space) == [*range(30), 100]
    assert _named(spark, table) == [*range(0, 30, 2), 100]
    left = spark.read.option("recursiveFileLookup", "true").schema("n long").parquet(table.path, table.merged_path)
    assert sorted(r.n for r in left.collect()) == [*range(0, 30, 2), 100]  # no file holds a dropped row


def test_merged_files_have_about_the_wanted_size(spark):
    space = TableSpace.fresh(spark, "merging_sizes")
    table, source = MergingTable(spark, space, "numbers", "n long, s string"), space.path("source")
    for i in range(9):
        _append(spark, table, source, range(i * 5000, i * 5000 + 5000))
    sizes = lambda path: sorted(r[0] for r in spark.read.option("recursiveFileLookup", "true").schema("n long").parquet(path).select("_metadata.file_size", "_metadata.file_path").distinct().collect())
    small = sizes(table.path)
    table.merge(spark, file_bytes=4 * small[-1] + 100)
    merged = sizes(table.merged_path)
    assert len(merged) == 3 and merged[0] < merged[1] / 2
    assert _named(spark, table) == list(range(45000))


def test_a_crash_before_the_switch_leaves_a_whole_table(spark, monkeypatch):
    space = TableSpace.fresh(spark, "merging_crash")
    table, source = MergingTable(spark, space, "numbers", "n long, s string"), space.path("source")
    _append(spark, table, source, range(5))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(MergingTable, "_switch", lambda *a: (_ for _ in ()).throw(RuntimeError("made up for the test")))
        table.merge(spark)
    assert _named(spark, table) == list(range(5))
    table.merge(spark)
    assert _named(spark, table) == list(range(5))
