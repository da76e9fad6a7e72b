"""A stored table in parts that are replaced one by one.

Each part lies in files of its own. A write adds files for the parts it changes
and then a new list of where every part lies, so files of other parts are never
touched and readers see either all of a write or nothing of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .store import TableStore

PART = "_part"


class Parts:
    """The table as of one of its lists, by default the newest."""

    def __init__(self, store: TableStore, layer: str, name: str, version: int | None = None):
        self.store, self.layer, self.name, self.version = store, layer, name, version

    def listed(self) -> dict[str, Row]:
        """Per part: its path, how many rows it has and the mark it was given."""
        lists = f"{self.name}_parts"
        if self.version is None:
            found = self.store.read(self.layer, lists)
        else:
            found = self.store.spark.read.parquet(f"{self.store.table_dir(self.layer, lists)}/v={self.version:06d}")
        return {} if found is None else {r["part"]: r for r in found.collect()}

    def read(self, wanted: Iterable[str] | None = None) -> DataFrame | None:
        """The ``wanted`` parts, or all; None if there are none."""
        listed = self.listed()
        paths = [listed[p]["path"] for p in (listed if wanted is None else wanted) if p in listed]
        return self.store.spark.read.parquet(*paths) if paths else None

    def replace(self, df: DataFrame, part: Column, written: Mapping[str, tuple[int, str]]) -> None:
        """Put the rows of ``df`` in place of the parts in ``written``, which holds
        the rows and the mark of each; a part without rows ceases to exist."""
        listed = {p: tuple(r) for p, r in self.listed().items() if p not in written}
        kept = {p: w for p, w in written.items() if w[0]}
        if kept:
            # One task's worth of rows a file, whether a part is large or small.
            rows = df.withColumn(PART, part).hint("rebalance", PART)
            path = self.store.write(rows, self.layer, f"{self.name}_files", [PART])
            listed |= {p: (p, f"{path}/{PART}={p}", *w) for p, w in kept.items()}
        listing = self.store.spark.createDataFrame(list(listed.values()), "part string, path string, rows long, mark string")
        self.store.write(listing.coalesce(1), self.layer, f"{self.name}_parts")
        self.version = self.store.versions(self.layer, f"{self.name}_parts")[-1]
