"""Catalog tables, their checkpoints, and snapshot tables for replay-safe upserts."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import run_dir, shared_dir


@dataclass(frozen=True)
class TableSpace:
    """A database and a checkpoint folder for one deployment of the pipelines.

    Tables are Parquet catalog tables stored under ``root``; each streaming query gets its own
    checkpoint folder ``root/_checkpoints/<name>``, so queries never share progress or state.
    """

    database: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str, database: str) -> "TableSpace":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/warehouse'")
        return cls(database, root)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "TableSpace":
        """A new, empty space under the shared folder (``spark.checkpoint.dir``)."""
        tag = uuid.uuid4().hex[:12]
        name = re.sub(r"[^a-z0-9_]", "_", f"{job}_{tag}".lower())
        return cls.create(spark, f"{shared_dir(spark)}/{name}", name)

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Used where one result feeds several branches of a plan: the branches read the written
    copy instead of each recomputing it, and the lineage is cut, so a lost executor re-reads
    the copy rather than re-running the work before it."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty Parquet table if it does not exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")


def insert_rows(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by position (as INSERT INTO does)."""
    df.write.insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder (a checkpoint) through the cluster file system. Only for folders the
    calling job created itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(p, True))


def remove_own(spark: SparkSession, folders: list[str], made: set[str]) -> list[str]:
    """Remove those of ``folders`` that the caller has ``made`` in this run, and return the others."""
    for folder in made.intersection(folders):
        remove_folder(spark, folder)
    return [f for f in folders if f not in made]


def view_text(spark: SparkSession, name: str) -> str:
    """The query that a view stands for."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").first().data_type


class SnapshotTable:
    """A keyed table kept as numbered snapshots, for upserts on formats without MERGE.

    Micro-batch ``n`` reads the newest committed snapshot numbered below ``n``, merges its
    changes and writes snapshot ``n`` (overwriting any earlier attempt), then records ``n`` in a
    commit log. A batch that is replayed after a failure therefore starts from the same base
    and writes the same result: replays are idempotent. Readers take the newest committed
    snapshot. One writer per table.

    Each batch rewrites the whole table, which suits tables of one row per key (customer
    totals); a table format with MERGE should be used for very large targets.
    """

    COMMITS = T.StructType([T.StructField("version", T.LongType())])

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _snapshot(self, version: int) -> str:
        return f"{self.root}/snapshots/v{version + 1:020d}"

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def latest_version(self, spark: SparkSession, below: int | None = None) -> int | None:
        try:
            log = spark.read.schema(self.COMMITS).parquet(self._commits())
        except AnalysisException:
            return None
        if below is not None:
            log = log.where(F.col("version") < F.lit(below))
        return log.agg(F.max("version")).first()[0]

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """The newest committed snapshot, or the newest one numbered below ``below``."""
        version = self.latest_version(spark, below)
        if version is None:
            raise FileNotFoundError(f"no committed snapshot in {self.root}")
        return spark.read.parquet(self._snapshot(version))

    def write(self, df: DataFrame, version: int) -> None:
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(self._snapshot(version))
        spark.createDataFrame([(version,)], self.COMMITS).write.mode("append").parquet(self._commits())

    def create_if_absent(self, initial: DataFrame) -> None:
        """Commit ``initial`` as the starting contents (version -1) unless a snapshot exists."""
        if self.latest_version(initial.sparkSession) is None:
            self.write(initial, -1)


def stream_id(batch: DataFrame) -> str:
    """The id of the streaming query that handed over ``batch``. It lasts as long as the query's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


class BatchTable:
    """An append-only table with one folder per stream and micro-batch.

    A batch that is replayed finds its rows written and changes nothing, while a stream with a new
    checkpoint adds to what is there. Each batch writes its own rows, however large the table is. The
    table can be queried by name; ``shown`` may say which rows and columns that gives.
    """

    def __init__(self, spark: SparkSession, space: TableSpace, name: str, columns: str, shown: str = "SELECT * FROM {rows}"):
        self.path = space.path(name)
        self.columns = columns
        if not spark.catalog.tableExists(space.table(name)):
            self.write(spark.createDataFrame([], columns), -1)
            spark.sql(f"CREATE VIEW {space.table(name)} AS {shown.format(rows=f'parquet.`{self.path}`')}")

    def folder(self, stream: str, batch_id: int) -> str:
        return f"{self.path}/stream={stream}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        folder = self.folder(stream_id(rows), batch_id)
        if not exists(rows.sparkSession, f"{folder}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, with their ``stream`` and ``batch_id``."""
        return spark.read.schema(f"{self.columns}, stream string, batch_id long").parquet(self.path)

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows that were there when ``batch`` came, whether or not it is replayed."""
        return self.read(batch.sparkSession).where((F.col("stream") != stream_id(batch)) | (F.col("batch_id") < batch_id)).drop("stream")

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """What the stream of ``batch`` wrote in ``batch_id``."""
        return self.read(batch.sparkSession).where((F.col("stream") == stream_id(batch)) & (F.col("batch_id") == batch_id)).drop("stream", "batch_id")


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
