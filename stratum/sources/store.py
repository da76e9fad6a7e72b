"""A folder of versioned Parquet tables.

Parquet has no MERGE and a job cannot overwrite the table it is reading, so
every write of ``<root>/<layer>/<name>`` goes to a new version folder
``v=<n>``; Spark's committer marks it complete with ``_SUCCESS``. Readers take
the highest complete version, so a failed or half-written run is invisible
and the previous state stays readable. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


def interim(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but compressed and by column. The
    files stay until the application's checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: dict[tuple[str, str], list[str]] = {}
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def versions(self, layer: str, name: str) -> list[int]:
        """Complete versions of a table, ascending."""
        p, fs = self._fs(self.table_dir(layer, name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v="):
                if fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    out.append(int(n[2:]))
        return sorted(out)

    def _all_versions(self, layer: str, name: str) -> list[int]:
        p, fs = self._fs(self.table_dir(layer, name))
        if not fs.exists(p):
            return []
        return sorted(
            int(st.getPath().getName()[2:])
            for st in fs.listStatus(p)
            if st.getPath().getName().startswith("v=")
        )

    def latest_path(self, layer: str, name: str) -> str | None:
        v = self.versions(layer, name)
        return f"{self.table_dir(layer, name)}/v={v[-1]:06d}" if v else None

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def read(self, layer: str, name: str) -> DataFrame | None:
        path = self.latest_path(layer, name)
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its path."""
        taken = self._all_versions(layer, name)
        nxt = (taken[-1] + 1) if taken else 1
        path = f"{self.table_dir(layer, name)}/v={nxt:06d}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        self._own.setdefault((layer, name), []).append(path)
        return path

    def prune_own(self, layer: str, name: str, keep: int = 2) -> None:
        """Delete versions this store wrote earlier in this run, keeping the
        newest ``keep`` (a reader of the previous version is not disturbed).
        Versions written by other runs are never touched."""
        own = self._own.get((layer, name), [])
        for path in own[:-keep] if keep else own:
            p, fs = self._fs(path)
            fs.delete(p, True)
        self._own[(layer, name)] = own[-keep:] if keep else []

    def create_empty(self, layer: str, name: str, ddl: str) -> None:
        """Create an empty typed table unless one exists."""
        if not self.exists(layer, name):
            self.write(self.spark.createDataFrame([], ddl), layer, name)
