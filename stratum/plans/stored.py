"""Tables that outlive a session, and jobs that go on from them.

Each bronze folder has its own tables below ``spark.sql.warehouse.dir``, which
on a cluster is a shared file system. A job finds there what earlier runs wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LANDED_AT
from ..sources.parts import Parts
from ..sources.store import TableStore


#: Raised when tables are built differently, so that old ones are not gone on from.
LAYOUT = 2


def home(spark: SparkSession, folder: str) -> TableStore:
    """The lasting tables built from the feeds of ``folder``."""
    name = hashlib.sha256(f"{LAYOUT} {folder.rstrip('/')}".encode()).hexdigest()[:16]
    return TableStore(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/stratum/{name}")


def rebuilt(store: TableStore, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write ``df`` as the table's next version and return what was written."""
    return store.spark.read.parquet(store.write(df, layer, name))


def landed_state(feeds: dict[str, DataFrame]) -> str:
    """Stands for the rows of feeds that only grow: how many landed on each day."""
    rows = {e: df.count() for e, df in feeds.items()}  # includes those without a landing time
    days = {d.isoformat(): n for d, n in landed_rows(feeds).items()}
    return hashlib.sha256(repr((sorted(rows.items()), days)).encode()).hexdigest()


def content_state(df: DataFrame) -> str:
    """Stands for the rows of ``df``, whatever their order."""
    total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return ":".join(str(v) for v in df.agg(F.count("*"), total).first())


def built_once(
    store: TableStore, layer: str, name: str, state: str, build: Callable[[], DataFrame]
) -> tuple[DataFrame, bool]:
    """The stored table, built anew only if its inputs are in another ``state``
    than when it was written. Returns the table and whether this run wrote it.

    The state is recorded after the table, so a stopped run builds it again."""
    known = store.read(layer, f"{name}_inputs")
    last = None if known is None else known.first()
    if last is not None and last["state"] == state and last["version"] in store.versions(layer, name):
        return store.spark.read.parquet(f"{store.table_dir(layer, name)}/v={last['version']:06d}"), False
    table = rebuilt(store, build(), layer, name)
    row = [(state, store.versions(layer, name)[-1])]
    store.write(store.spark.createDataFrame(row, "state string, version int").coalesce(1), layer, f"{name}_inputs")
    return table, True


def day_end(day: date) -> Column:
    """Midnight after ``day``: when its daily run takes place."""
    return F.date_add(F.lit(day), 1).cast("timestamp_ntz")


def landed_rows(feeds: dict[str, DataFrame]) -> dict[date, int]:
    """Days on which rows of any feed landed, in order, and how many did."""
    days = None
    for df in feeds.values():
        d = df.where(F.col(LANDED_AT).isNotNull()).groupBy(F.to_date(LANDED_AT).alias("d")).agg(F.count("*").alias("n"))
        days = d if days is None else days.unionByName(d)
    return {r["d"]: r["n"] for r in days.groupBy("d").agg(F.sum("n").alias("n")).orderBy("d").collect()}


def landing_days(feeds: dict[str, DataFrame]) -> list[date]:
    """Days on which rows of any feed landed, in order."""
    return list(landed_rows(feeds))


def day_rows(store: TableStore, entity: str, feed: DataFrame, day: date) -> DataFrame:
    """What landed on ``day``: the day's own part of the feed, if the feed has been
    laid out by day and the part holds all of its rows, or else a scan of the feed."""
    landed = feed.where(F.to_date(LANDED_AT) == F.lit(day))
    parts = Parts(store, "bronze", entity)
    part = parts.listed().get(day.isoformat())
    if part is None or part["rows"] != landed.count():
        return landed
    return parts.read([part["part"]]).select(*feed.columns)


def changed_days(landed: dict[date, int], taken: dict[date, int]) -> list[date]:
    """Days on which other numbers of rows have landed than were taken, in order."""
    return sorted(d for d in landed.keys() | taken.keys() if landed.get(d) != taken.get(d))


def kept_current(
    store: TableStore,
    layer: str,
    name: str,
    feeds: dict[str, DataFrame],
    build: Callable[[dict[str, DataFrame]], DataFrame],
    apply: Callable[[DataFrame, date], DataFrame],
) -> tuple[DataFrame, bool]:
    """Bring a stored table up to the last landing day of its feeds.

    The first run writes ``build(feeds)``, the state after all days so far. Later
    ones write ``apply(table, day)`` for each day that has landed since. The number
    of rows taken of each day is recorded after the table version, so a stopped
    run goes on from the last version recorded. If more rows have landed since on
    the last day, that day is applied anew to the version before it; if they have
    on an earlier day, or there is no such version, the table is built anew, as
    every later day depends on them. Returns the table and whether this run
    wrote it.
    """
    progress = f"{name}_days"
    landed = landed_rows(feeds)
    version = lambda n: store.spark.read.parquet(f"{store.table_dir(layer, name)}/v={n:06d}")

    def record(taken: dict[date, int], now: int, before: int | None) -> None:
        rows = [(d, n, now, before) for d, n in taken.items()]
        frame = store.spark.createDataFrame(rows, "day date, landed long, version int, before int")
        store.write(frame.coalesce(1), layer, progress)

    def rebuild() -> tuple[DataFrame, bool]:
        table = rebuilt(store, build(feeds), layer, name)
        if landed:
            record(landed, store.versions(layer, name)[-1], None)
        return table, True

    done = store.read(layer, progress)
    rows = done.collect() if done is not None and store.exists(layer, name) else []  # one per landing day
    if not rows:
        return rebuild()
    taken = {r["day"]: r["landed"] for r in rows}
    now, before, last = rows[0]["version"], rows[0]["before"], max(taken)
    pending = changed_days(landed, taken)
    if pending and (pending[0] < last or (pending[0] == last and before is None)):
        return rebuild()
    for day in pending:
        base = before if day == last else now
        rebuilt(store, apply(version(base), day), layer, name)
        now, before = store.versions(layer, name)[-1], base
        taken[day] = landed[day]
        record(taken, now, before)
        store.prune_own(layer, name)
    return version(now), bool(pending)
