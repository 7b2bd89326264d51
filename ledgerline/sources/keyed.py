"""Keyed tables that streams upsert into, for formats without MERGE.

The table's name is a view over a base folder and one folder for each upsert since. An upsert writes
only the keys it changes, then points the view at the new set of folders in one catalog update. So a
query by name always sees a whole version, and a crash at any step leaves the one before. After some
upserts the folders are merged into a new base, which bounds what a reader opens.

Upserts never change or remove a folder, so queries under way go on. Remove those that the view no longer
names when no query can need them. One job at a time may write to a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import TableSpace, remove_own, view_text


@dataclass(frozen=True)
class Upsert:
    """How a column changes: ``change`` combines a key's changes, ``merged`` the ``old`` value and the ``new`` one.

    Both are SQL with ``{c}`` for the column. A key that is new takes ``new``. ``written_at`` numbers the upserts.
    """

    change: str
    merged: str


REPLACE = Upsert("max_by({c}, written_at)", "new.{c}")
#: A null counts as absent; the sum is null only if both sides are.
ADD = Upsert("sum({c})", "coalesce(old.{c} + new.{c}, old.{c}, new.{c})")


def newest(*order: str) -> Upsert:
    """Keep the version with the greatest ``order``, whenever it arrives."""
    of = lambda side: f"struct({', '.join(side + c for c in order)})"
    return Upsert(f"max_by({{c}}, {of('')})", f"if({of('new.')} > {of('old.')}, new.{{c}}, old.{{c}})")


@dataclass(frozen=True)
class _Part:
    """An upsert's folder, whose name says where it comes from. Once merged, an empty one remembers the batch."""

    at: int
    kind: str
    stream: str
    batch: int

    @property
    def folder(self) -> str:
        return f"{self.at:09d}.{self.kind}.{self.stream}.{self.batch}.{uuid.uuid4().hex[:8]}"

    @classmethod
    def parse(cls, folder: str) -> "_Part":
        at, kind, stream, batch, _ = folder.split(".")
        return cls(int(at), kind, stream, int(batch))


MERGED = "merged"


class KeyedTable:
    """A table with upserts by ``key``, which is matched null-safely.

    ``columns`` maps each other column to the type it is kept in and the one that readers see.
    ``kinds`` names the ways to upsert, each with an ``Upsert`` for every column. Existing rows may repeat
    a key; an upsert then changes all of them.
    """

    def __init__(self, spark: SparkSession, space: TableSpace, name: str, key: str, columns: dict[str, tuple[str, str]], kinds: dict[str, dict[str, Upsert]], initial: DataFrame | None = None, merge_after: int = 16):
        self.name, self.key, self.columns, self.kinds, self.merge_after = space.table(name), key, columns, kinds, merge_after
        self.path = space.path(name)
        self.made: set[str] = set()
        if not spark.catalog.tableExists(self.name):
            rows = spark.createDataFrame([], f"{key} string, {', '.join(f'{c} {kept}' for c, (kept, _) in columns.items())}") if initial is None else initial
            base = self._write_base(rows)
            spark.sql(f"CREATE VIEW {self.name} AS {self._sql(base, [], shown=True)}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def upsert(self, changes: DataFrame, kind: str, stream: str = "none", batch_id: int = -1) -> None:
        """Apply ``changes`` (one row per key). A batch of ``stream`` that was applied before changes nothing."""
        spark = changes.sparkSession
        base, folders = self._version(spark)
        parts = [_Part.parse(f) for f in folders]
        if batch_id >= 0 and any(p.stream == stream and p.batch >= batch_id for p in parts):
            return
        live = [p for p in parts if p.kind != MERGED]
        if len(live) >= self.merge_after or any(p.kind != kind for p in live):
            base, folders = self._merged(spark, base, folders, parts)
        part = _Part(max((p.at for p in parts), default=0) + 1, kind, stream, batch_id)
        self._switch(spark, base, [*folders, self._write(changes, part)])

    def changes(self, spark: SparkSession) -> DataFrame:
        """What each batch wrote since the folders were last merged, with its ``batch_id``."""
        _, folders = self._version(spark)
        return spark.read.parquet(*(f"{self.path}/{f}" for f in folders)).drop("written_at")

    def rewrite(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Replace all rows by what ``change`` makes of them, and remove the files that held them.

        No query may be reading the table. Only folders that this object wrote are removed; those of others
        are returned, for you to remove.
        """
        base, folders = self._version(spark)
        self._switch(spark, *self._merged(spark, base, folders, [_Part.parse(f) for f in folders], change))
        return remove_own(spark, [f"{self.path}/{f}" for f in (base, *folders)], self.made)

    def _merged(self, spark: SparkSession, base: str, folders: list[str], parts: list[_Part], change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[str, list[str]]:
        base = self._write_base(change(spark.sql(self._sql(base, folders, shown=False))))
        last = {p.stream: max(x.batch for x in parts if x.stream == p.stream) for p in parts if p.batch >= 0}
        nothing = spark.read.parquet(f"{self.path}/{base}").limit(0)
        at = max((p.at for p in parts), default=0)
        return base, [self._write(nothing, _Part(at, MERGED, stream, batch)) for stream, batch in last.items()]

    def _write_base(self, rows: DataFrame) -> str:
        folder = f"base-{uuid.uuid4().hex}"
        self._kept(rows).write.parquet(f"{self.path}/{folder}")
        self.made.add(f"{self.path}/{folder}")
        return folder

    def _write(self, rows: DataFrame, part: _Part) -> str:
        folder = part.folder
        self._kept(rows).withColumns({"written_at": F.lit(part.at), "batch_id": F.lit(part.batch).cast("long")}).write.parquet(f"{self.path}/{folder}")
        self.made.add(f"{self.path}/{folder}")
        return folder

    def _kept(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key, *(F.col(c).cast(kept).alias(c) for c, (kept, _) in self.columns.items()))

    def _version(self, spark: SparkSession) -> tuple[str, list[str]]:
        """The base folder and the upserts' folders that the view names."""
        text = view_text(spark, self.name)
        upserts = re.search(r"/\{([^}`]+)\}`", text)
        return re.search(r"base-\w+", text)[0], upserts[1].split(",") if upserts else []

    def _switch(self, spark: SparkSession, base: str, folders: list[str]) -> None:
        spark.sql(f"ALTER VIEW {self.name} AS {self._sql(base, folders, shown=True)}")

    def _sql(self, base: str, folders: list[str], shown: bool) -> str:
        old, key = f"parquet.`{self.path}/{base}`", self.key
        to = lambda c, value: f"CAST({value} AS {self.columns[c][shown]}) AS {c}"
        if not folders:
            return f"SELECT {key}, {', '.join(to(c, c) for c in self.columns)} FROM {old}"
        kind = self.kinds[next((p.kind for p in map(_Part.parse, folders) if p.kind != MERGED), next(iter(self.kinds)))]
        changes = ", ".join(f"{kind[c].change.format(c=c)} AS {c}" for c in self.columns)
        merged = ", ".join(to(c, f"IF(new.hit, {kind[c].merged.format(c=c)}, old.{c})") for c in self.columns)
        return f"""
            WITH new AS (SELECT {key}, true AS hit, {changes} FROM parquet.`{self.path}/{{{",".join(folders)}}}` GROUP BY {key})
            SELECT old.{key}, {merged} FROM {old} AS old LEFT JOIN new ON old.{key} <=> new.{key}
            UNION ALL
            SELECT {key}, {", ".join(to(c, c) for c in self.columns)} FROM new LEFT ANTI JOIN {old} AS old ON old.{key} <=> new.{key}"""

