"""Export files read as text and published as they arrive. All file contents are made up here."""

from pathlib import Path

import pytest

from ledgerline.sources.exports import few_listing_tasks, publish_export_files, read_export_files
from ledgerline.sources.messages import Topic, header_text, read_messages
from ledgerline.streaming.control import drain

FILES = {
    "a/1.jsonl": ['{"StoreID":"S1"}', "", "  \t", '{"StoreID":"S2"}\r', "broken {"],
    "a/2 x+%41é.jsonl": ['{"StoreID":"S1"}'] * 3,
    "b.jsonl": [f'{{"StoreID":"S{i % 3}","n":{i}}}' for i in range(5000)],
    "empty.jsonl": [],
}


def write(folder: Path, names) -> None:
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(x + "\n" for x in FILES[name]).encode())


def lines_of(names) -> list[tuple]:
    return sorted((name, i, x) for name in names for i, x in enumerate(FILES[name], 1))


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_split_files_are_numbered(spark, tmp_path, small_splits):
    write(tmp_path, FILES)
    got = read_export_files(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path / "b.jsonl")).rdd.getNumPartitions() > 10
    assert sorted(map(tuple, got.collect())) == lines_of(FILES)


def sent(spark, topic) -> list:
    rows = read_messages(spark, topic).select(header_text("file_name").alias("file"), header_text("line_no").cast("long").alias("line"), "key", "value", "partition", "offset")
    return sorted(rows.collect(), key=lambda x: (x.file, x.line))


def test_each_file_is_published_once_and_in_order(spark, tmp_path, small_splits):
    folder, checkpoint, topic = tmp_path / "in", str(tmp_path / "cp"), Topic(path=str(tmp_path / "topic"), with_headers=True)
    names = list(FILES)
    for part in (names[:1], names[1:]):
        write(folder, part)
        drain(publish_export_files(spark, str(folder), topic, checkpoint))
    drain(publish_export_files(spark, str(folder), topic, checkpoint))
    # A run that ended after sending its last batch and before noting it.
    last = max((tmp_path / "cp" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    drain(publish_export_files(spark, str(folder), topic, checkpoint))

    got = sent(spark, topic)
    assert [(x.file, x.line, bytes(x.value).decode()) for x in got] == [(f, i, x + "\n") for f, i, x in lines_of(FILES)]
    assert len({(x.partition, x.offset) for x in got}) == len(got)
    by_key = {}
    for x in got:
        if x.key is not None:
            by_key.setdefault(bytes(x.key), []).append((x.partition, x.offset))
    assert set(by_key) == {b"S0", b"S1", b"S2"}
    assert all(places == sorted(places) and len({p for p, _ in places}) == 1 for places in by_key.values())


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(200):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "x.jsonl").write_text("{}\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    with few_listing_tasks(spark):
        assert read_export_files(spark, str(tmp_path)).count() == 200
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    context.setJobGroup("tests", "tests")
    assert all(x.numTasks < 200 for x in map(tracker.getStageInfo, stages) if x)
