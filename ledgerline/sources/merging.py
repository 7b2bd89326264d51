"""Append-only tables whose small files are merged, or rewritten, while streams write and read them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import BatchTable, TableSpace, exists, remove_own, stream_id, view_text


class MergingTable(BatchTable):
    """A table whose batches land in folders of their own and are merged into large files later.

    Streams read what lands, each file once, so merged or rewritten rows are never new to them. The table's
    name stands for the merged files and the batches since. A merge changes it in one catalog update, so a
    query sees every row once, and a crash at any step leaves the version before. One job at a time may merge.
    """

    def __init__(self, spark: SparkSession, space: TableSpace, name: str, columns: str):
        self.name, self.merged_path = space.table(name), space.path(f"{name}_merged")
        self.names = ", ".join(f"`{c}`" for c in spark.createDataFrame([], columns).columns)
        self.made: set[str] = set()
        super().__init__(spark, space, name, columns, f"SELECT {self.names} FROM {{rows}}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        # A batch may be replayed after its folder was merged and removed.
        spark, stream = rows.sparkSession, stream_id(rows)
        if batch_id >= 0 and self._version(spark)[1].get(stream, -1) >= batch_id:
            return
        super().write(rows, batch_id)
        self.made.add(self.folder(stream, batch_id))

    def stream(self, spark: SparkSession) -> DataFrame:
        """The rows that have landed, then those that land, as a stream."""
        return spark.readStream.schema(self.columns).parquet(self.path)

    def merge(self, spark: SparkSession, file_bytes: int = 128 << 20) -> None:
        """Merge the batches that landed since the last merge into files of about ``file_bytes`` and a smaller one for the rest."""
        folders, merged = self._version(spark)
        landed = self._landed(spark)
        if landed != merged:
            rows = _packing(spark, file_bytes).read.schema(f"{self.columns}, stream string, batch_id long").parquet(self.path)
            new = self._write_merged(rows.where(f"({_upto(landed)}) AND NOT ({_upto(merged)})"))
            self._switch(spark, [*folders, new], landed)

    def rewrite(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame], file_bytes: int = 128 << 20) -> list[str]:
        """Replace all rows by what ``change`` makes of them, and remove the files that held them.

        Streams that read the table must have taken all that landed, and no query may be reading it. Only
        folders that this object wrote are removed; those of others are returned, for you to remove.
        """
        folders, merged = self._version(spark)
        landed, packing = self._landed(spark), _packing(spark, file_bytes)
        late = packing.read.schema(f"{self.columns}, stream string, batch_id long").parquet(self.path)
        rows = late.where(f"({_upto(landed)}) AND NOT ({_upto(merged)})").drop("stream", "batch_id")
        if folders:
            rows = packing.read.schema(self.columns).parquet(*folders).unionByName(rows)
        new = self._write_merged(change(rows))
        self._switch(spark, [new], landed)
        batches = self.read(spark).where(_upto(landed)).select("stream", "batch_id").distinct().collect()
        return remove_own(spark, [*folders, *(self.folder(*b) for b in batches)], self.made)

    def _landed(self, spark: SparkSession) -> dict[str, int]:
        """The last whole batch of each stream. Batches come in turn, so only the latest can be under way."""
        _, merged = self._version(spark)
        latest = self.read(spark).where(f"NOT ({_upto(merged)})").groupBy("stream").agg(F.max("batch_id")).collect()
        whole = {s: b if exists(spark, f"{self.folder(s, b)}/_SUCCESS") else b - 1 for s, b in latest}
        return merged | whole

    def _write_merged(self, rows: DataFrame) -> str:
        folder = f"{self.merged_path}/{uuid.uuid4().hex}"
        rows.selectExpr(self.names.split(", ")).write.parquet(folder)
        self.made.add(folder)
        return folder

    def _version(self, spark: SparkSession) -> tuple[list[str], dict[str, int]]:
        """The merged folders that the name stands for, and each stream's last merged batch."""
        if not spark.catalog.tableExists(self.name):
            return [], {}
        text = view_text(spark, self.name)
        last = re.findall(r"stream = '([^']+)' AND batch_id <= (-?\d+)", text)
        return re.findall(rf"parquet\.`({re.escape(self.merged_path)}/\w+)`", text), {s: int(b) for s, b in last}

    def _switch(self, spark: SparkSession, folders: list[str], merged: dict[str, int]) -> None:
        parts = [f"SELECT {self.names} FROM parquet.`{f}`" for f in folders]
        since = f"SELECT {self.names} FROM parquet.`{self.path}` WHERE NOT ({_upto(merged)})"
        spark.sql(f"ALTER VIEW {self.name} AS {' UNION ALL '.join([*parts, since])}")


def _upto(batches: dict[str, int]) -> str:
    """SQL that holds for the given batch of each stream and those before it."""
    return " OR ".join(f"(stream = '{s}' AND batch_id <= {b})" for s, b in sorted(batches.items())) or "false"


def _packing(spark: SparkSession, file_bytes: int) -> SparkSession:
    """A session whose scans put small files together up to ``file_bytes`` a task, so each task writes one file without a shuffle."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(file_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session
