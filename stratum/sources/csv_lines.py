"""CSV records from a table of physical lines, and typed parsing of them.

Input rows are ``(file_name, line_no, line)`` with ``line_no`` counting from
1 within each file. A record is a run of lines joined by a line break while
a double quote is open, so a line starts a new record exactly when the
number of quotes in all earlier lines of its file is even.

That prefix parity is computed without sending a file through one task:
lines are cut into blocks of ``block_lines``; each block's parity and last
record start are aggregated (a small table), carried forward across blocks
with a window over that small table, and combined with running values
inside each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import TableSpec

BLOCK_LINES = 65_536
# Commas not inside a quoted field: an even number of quotes follows them.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# \z, as $ would also match before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Join physical lines into records: ``file_name, line_no`` (of the first
    line), ``record`` (text, inner line breaks restored) and ``ordinal``
    (0 for the first record of the file, its header)."""
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    base = lines.select(
        "file_name", "line_no", "line",
        F.floor((F.col("line_no") - 1) / block_lines).alias("_block"),
        (quotes % 2).alias("_odd"),
    )
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no")
    before_in_block = in_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = base.groupBy("file_name", "_block").agg(F.sum("_odd").alias("_b_odd"))
    across = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = blocks.select(
        "file_name", "_block", F.coalesce(F.sum("_b_odd").over(across), F.lit(0)).alias("_b_prefix")
    )
    marked = (
        base.join(block_prefix, ["file_name", "_block"])
        .withColumn("_open_before", (F.col("_b_prefix") + F.coalesce(F.sum("_odd").over(before_in_block), F.lit(0))) % 2)
        .withColumn("_start", F.when(F.col("_open_before") == 0, F.col("line_no")))
    )
    # Last record start at or before each line: running max inside the block,
    # else the last start of an earlier block.
    last_in_block = marked.groupBy("file_name", "_block").agg(F.max("_start").alias("_b_last"))
    carried = last_in_block.select(
        "file_name", "_block", F.max("_b_last").over(across).alias("_carry")
    )
    running = F.max("_start").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    owned = marked.join(carried, ["file_name", "_block"]).withColumn(
        "_record", F.coalesce(running, F.col("_carry"))
    )
    records = owned.groupBy("file_name", F.col("_record").alias("line_no")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]), "\n"
        ).alias("record")
    )
    # Line numbers count from 1, so the header is the record starting at line 1.
    return records.withColumn("ordinal", F.when(F.col("line_no") == 1, 0).otherwise(1))


def split_fields(record: Column) -> Column:
    """Fields of a record: split on commas outside quotes, unquote quoted
    fields (a doubled quote inside is one quote), empty fields NULL."""
    raw = F.split(record, SPLIT_OUTSIDE_QUOTES, -1)

    def unquote(x: Column) -> Column:
        quoted = x.rlike(r'^"[\s\S]*"$') & (F.length(x) >= 2)
        inner = F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(x)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def entity_of(file_name: Column) -> Column:
    """The path segment after ``raw/``; empty when there is none."""
    return F.regexp_extract(file_name, r"(?:^|/)raw/([^/]+)/", 1)


def field_check(value: Column, column: str, spec: TableSpec) -> tuple[Column, Column]:
    """``(reason, typed)`` for one field: reason is NULL when the value fits.

    bigint: optional minus and digits; decimal(p,2): digits with an optional
    fraction, rounded half up, 'overflow' past p-2 integer digits; timestamp:
    ``yyyy-MM-dd HH:mm:ss`` naming a real instant; text: at most its bound in
    characters, kept exactly. NULL always fits.
    """
    t = dict(spec.columns)[column]
    if t == "bigint":
        typed = value.try_cast("bigint")
        bad = ~value.rlike(INTEGER_TEXT) | typed.isNull()
        return F.when(value.isNotNull() & bad, F.lit("type")), typed
    if t.startswith("decimal"):
        typed = value.try_cast(t)
        return (
            F.when(value.isNotNull() & ~value.rlike(DECIMAL_TEXT), F.lit("type"))
            .when(value.isNotNull() & typed.isNull(), F.lit("overflow")),
            typed,
        )
    if t == "timestamp_ntz":
        def part(start: int, n: int) -> Column:
            return value.substr(start, n).try_cast("int")

        sec = part(18, 2)
        typed = F.when(
            value.rlike(TIMESTAMP_TEXT) & (sec < 60),
            F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec),
        )
        return F.when(value.isNotNull() & typed.isNull(), F.lit("type")), typed
    bound = spec.text_bound(column)
    return F.when(F.char_length(value) > bound, F.lit("length")), value


def with_fields(records: DataFrame) -> DataFrame:
    """Data records with their split fields (``_f``) and their file's header
    width (``_width``). Headers are one row per file."""
    headers = records.where(F.col("ordinal") == 0).select(
        F.col("file_name").alias("_h_file"), F.size(split_fields(F.col("record"))).alias("_width")
    )
    data = records.where(F.col("ordinal") == 1).join(headers, F.col("file_name") == F.col("_h_file"), "left")
    return data.drop("_h_file").withColumn("_f", split_fields(F.col("record")))


def _checked(spec: TableSpec) -> tuple[Column, Column, list[Column]]:
    """(width_ok, first failing (column, reason) struct, typed columns)."""
    checks = []
    typed_cols = []
    for i, name in enumerate(spec.names):
        reason, typed = field_check(F.try_element_at(F.col("_f"), F.lit(i + 1)), name, spec)
        checks.append(F.when(reason.isNotNull(), F.struct(F.lit(name).alias("c"), reason.alias("r"))))
        typed_cols.append(typed)
    width_ok = (F.size("_f") == F.col("_width")) & (F.size("_f") == len(spec.names))
    return width_ok, F.coalesce(*checks), typed_cols


def typed_records(fields: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one entity's data records (from ``with_fields``).

    Output: ``file_name, line_no``, the spec's columns typed, ``column`` (the
    first failing field in file order, NULL for a wrong field count) and
    ``reason`` ('fields', 'type', 'overflow', 'length'; NULL for a good
    record). The header's field count is the file's expected width.
    """
    width_ok, first_bad, typed_cols = _checked(spec)
    return fields.select(
        "file_name", "line_no",
        *[F.when(width_ok, c).alias(n) for c, n in zip(typed_cols, spec.names)],
        F.when(width_ok, first_bad["c"]).alias("column"),
        F.when(~width_ok, F.lit("fields")).otherwise(first_bad["r"]).alias("reason"),
    )


def _verdict(specs: dict[str, TableSpec], entity: Column) -> Column:
    """Struct (c, r) of a record's first problem, NULL for a good record."""
    verdict = None
    for name, spec in specs.items():
        width_ok, first_bad, _ = _checked(spec)
        v = F.when(~width_ok, F.struct(F.lit(None).cast("string").alias("c"), F.lit("fields").alias("r"))).otherwise(
            first_bad
        )
        verdict = F.when(entity == name, v) if verdict is None else verdict.when(entity == name, v)
    return verdict


def record_problems(fields: DataFrame, specs: dict[str, TableSpec], entity: Column) -> DataFrame:
    """Check records of several entities in one pass: ``file_name, line_no,
    column, reason`` (reason NULL for a good record)."""
    return fields.select("file_name", "line_no", _verdict(specs, entity).alias("_v")).select(
        "file_name", "line_no", F.col("_v.c").alias("column"), F.col("_v.r").alias("reason")
    )


def bad_records(fields: DataFrame, specs: dict[str, TableSpec], entity: Column, *keep: str) -> DataFrame:
    """Only the records with a problem, with ``column`` and ``reason``.

    The verdict is exploded from a zero- or one-element array rather than
    filtered on, so the wide check expression is evaluated once per record
    (a filter on it would be inlined and evaluate it a second time).
    """
    found = F.explode(F.array_compact(F.array(_verdict(specs, entity)))).alias("_v")
    return fields.select("file_name", "line_no", *keep, found).select(
        "file_name", "line_no", *keep, F.col("_v.c").alias("column"), F.col("_v.r").alias("reason")
    )
