"""Structured Streaming ingest of the landed change feeds.

Both jobs read newly landed Parquet files with the file stream source
(progress, and so exactly-once consumption, is kept in the query's
checkpoint folder) and apply each micro-batch with ``foreachBatch``. State
lives in versioned tables of a ``TableStore``; each batch writes a new
version, so a restart after a failure resumes from the last committed
offsets and the last complete table version. Applying changes is guarded by
the per-key ``(updated_timestamp, landed_at)`` order, which makes a replayed
batch change nothing and the result independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import MONEY
from ..operators.current import CURRENT_ORDER, current_rows, latest
from ..schema import SPECS, UPDATED_AT
from ..sources.store import TableStore

PROCESSED_AT = "processed_at"


def _status(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p)


def feed_edition(spark: SparkSession, folder: str, table: str) -> str:
    """Names the feed whose files a stream counts as seen. A folder of files only
    grows and is one feed for good; a single file is replaced whole under its
    name, and a stream would not read it again, so each edition is a feed."""
    status = _status(spark, f"{folder.rstrip('/')}/{table}.parquet")
    return table if status.isDirectory() else f"{table}-{status.getModificationTime()}-{status.getLen()}"


def feed_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one landed table: ``<folder>/<table>.parquet``
    is either a folder that landing jobs add files to, or a single file."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def merge_newest(stored: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """Per key, keep whichever row is later by ``(updated_timestamp, landed_at)``;
    a stored row wins ties, so reapplying a batch changes nothing."""
    if stored is None:
        return latest(changes, key, CURRENT_ORDER)
    tagged = stored.withColumn("_new", F.lit(0)).unionByName(changes.withColumn("_new", F.lit(1)))
    return _merge(tagged, key)


def _merge(tagged: DataFrame, key: str) -> DataFrame:
    # Order: updated, landed, then stored before new (so the stored row is
    # kept on an exact tie), then the remaining columns.
    cols = [c for c in tagged.columns if c != "_new"]
    rest = [c for c in cols if c not in (key, *CURRENT_ORDER)]
    packed = F.struct(*[F.col(c) for c in CURRENT_ORDER], (-F.col("_new")).alias("_pref"), *[F.col(c) for c in rest])
    agg = tagged.groupBy(key).agg(F.max(packed).alias("_w"))
    return agg.select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in cols])


def apply_order_changes(
    store: TableStore, batch: DataFrame, layer: str, name: str, key: str, batch_id: int = 0
) -> None:
    """One micro-batch of the order feed into the silver table. Rows without a
    key or time are added to the quarantine; a replayed batch replaces its own."""
    valid = F.col(key).isNotNull() & F.col(UPDATED_AT).isNotNull()
    bad = batch.where(~valid)
    if bad.limit(1).count():
        bad = bad.withColumn("batch_id", F.lit(batch_id).cast("long"))
        earlier = store.read(layer, f"{name}_quarantine")
        if earlier is not None:
            bad = earlier.where(F.col("batch_id") != batch_id).unionByName(bad)
        store.write(bad, layer, f"{name}_quarantine")
        store.prune_own(layer, f"{name}_quarantine")
    changes = latest(batch.where(valid), key, CURRENT_ORDER).withColumn(
        PROCESSED_AT, F.localtimestamp()
    )
    merged = merge_newest(store.read(layer, name), changes, key)
    store.write(merged, layer, name)
    store.prune_own(layer, name)


def cdc_to_silver(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    entity: str = "orders",
    layer: str = "silver",
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the ingest of one bronze feed into ``<layer>.<entity>``; it
    processes everything landed so far and stops (``availableNow``)."""
    spec = SPECS[entity]
    table = f"bronze_{entity}"
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    stream = feed_stream(spark, folder, table, schema, max_files)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_order_changes(store, df, layer, entity, spec.key, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def apply_line_changes(
    store: TableStore, batch: DataFrame, order_days: DataFrame, layer: str = "stream"
) -> None:
    """One micro-batch of the line feed: update line state, then rewrite the
    totals of the days whose lines changed (old and new order of a line).

    Those days are noted before the state is replaced. If the job stops in
    between, the replay can't tell a moved line's old order any more, but still
    finds its day among the noted ones."""
    key = "order_item_id"
    valid = batch.where(F.col(key).isNotNull() & F.col(UPDATED_AT).isNotNull())
    state = store.read(layer, "line_state")
    merged = merge_newest(state, latest(valid, key, CURRENT_ORDER), key)
    touched_keys = valid.select(key).distinct()
    touched_orders = valid.select("order_id")
    if state is not None:
        touched_orders = touched_orders.unionByName(state.join(touched_keys, key, "left_semi").select("order_id"))
    days = order_days.join(touched_orders.distinct(), "order_id", "left_semi").select("day")
    noted = store.read(layer, "open_days")
    days = (days if noted is None else days.unionByName(noted)).distinct()
    store.write(days, layer, "open_days")
    store.write(merged, layer, "line_state")
    store.prune_own(layer, "line_state")
    _recount(store, order_days, layer)


def _recount(store: TableStore, order_days: DataFrame, layer: str) -> None:
    """Replace the totals of the days noted as open, and close them."""
    days, new_state = store.read(layer, "open_days"), store.read(layer, "line_state")
    fresh = (
        new_state.join(order_days, "order_id")
        .join(days, "day", "left_semi")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("line_amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    )
    totals = store.read(layer, "daily_revenue")
    kept = totals.join(days, "day", "left_anti") if totals is not None else None
    store.write(fresh if kept is None else kept.unionByName(fresh), layer, "daily_revenue")
    store.write(days.limit(0), layer, "open_days")
    store.prune_own(layer, "open_days")
    store.prune_own(layer, "daily_revenue")


def follow_order_days(store: TableStore, order_days: DataFrame, layer: str = "stream") -> DataFrame:
    """Keep ``order_days(order_id, day)`` beside the totals, which depend on it.

    The days that orders have joined or left since the last run are noted before
    the new table is written and recounted after it, so a stopped run leaves
    nothing out. Returns the stored table.
    """
    known = store.read(layer, "order_days")
    if known is not None:
        old, new = known.withColumnRenamed("day", "_old"), order_days.withColumnRenamed("day", "_new")
        moved = old.join(new, "order_id", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
        days = moved.select(F.explode(F.array("_old", "_new")).alias("day")).where("day is not null")
        noted = store.read(layer, "open_days")
        days = (days if noted is None else days.unionByName(noted)).distinct().checkpoint()
        if days.isEmpty():
            return known
        store.write(days, layer, "open_days")
    store.write(order_days, layer, "order_days")
    stored = store.read(layer, "order_days")
    if store.exists(layer, "open_days") and store.exists(layer, "line_state"):
        _recount(store, stored, layer)
    return stored


def current_order_days(orders_feed: DataFrame) -> DataFrame:
    """(order_id, day) of current orders with an order time."""
    cur = current_rows(orders_feed, "order_id", ["order_timestamp"]).where(F.col("order_timestamp").isNotNull())
    return cur.select("order_id", F.to_date("order_timestamp").alias("day"))


def daily_revenue_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    order_days: DataFrame,
    layer: str = "stream",
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the streaming day totals over the order-line feed."""
    table = "bronze_order_items"
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    stream = feed_stream(spark, folder, table, schema, max_files)
    return (
        stream.writeStream.foreachBatch(lambda df, _epoch: apply_line_changes(store, df, order_days, layer))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
