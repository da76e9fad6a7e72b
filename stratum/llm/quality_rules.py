"""Text quality rules whose cutoffs follow the corpus.

Each document is measured once. Quantile sketches of the measures are built per
language and source, merged into one per language, and turned into upper and
lower limits that fit what is usual there; the limits are joined back and the
documents outside them go. All of it is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Documents of a group that weigh as much as the limits of its language.
LEAST_GROUP = 200
#: Ratio of neighbouring steps that values are counted in.
STEP = 1.02
#: Interquartile ranges between the middle half and a limit.
REACH = 4.0

#: Measures that a document may not exceed, with the least interquartile range
#: assumed: where almost all documents agree, small differences are no fault.
UPPER = {"symbols_per_word": 0.05, "repeated_lines": 0.05, "repeated_words": 0.08, "word_length": 0.5}
#: Measures that a document may not fall below.
LOWER = {"word_length": 0.5}


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def measure(docs: DataFrame) -> DataFrame:
    """Measure ``docs(doc_id, text, lang, source, ...)``; one row per row.

    Returns doc_id, lang, source, n_words, n_lines (with a word), word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word, equal to an earlier line) and
    n_repeat_words (words in three-word runs found at least twice). A null
    text counts as one without words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    removed = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        _words(text).alias("words"),
    )
    # A run is known by its hash; sorting brings equal runs together.
    words = F.col("words")
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")),
    )
    counted = split.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(runs).alias("runs"),
    )
    runs = F.col("runs")
    again = F.filter(
        runs,
        lambda r, i: (r["run"] == F.get(runs, i + 1)["run"]) | (r["run"] == F.get(runs, i - 1)["run"]),
    )
    covered = F.flatten(F.transform(again, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2)))
    return counted.select(
        "doc_id", "lang", "source", "n_words", "n_lines", "word_chars", "n_symbols", "n_dup_lines",
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
    )


def _quartiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, name, rows, low, high): the quartiles of each measure from
    ``counts(..., name, step, n)``. A group has a few hundred steps at most."""
    steps = counts.groupBy(*keys, "name", "step").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "name")
    placed = steps.withColumns({"rows": F.sum("n").over(group), "upto": F.sum("n").over(group.orderBy("step"))})
    value = F.when(F.col("step").isNull(), 0.0).otherwise(F.pow(F.lit(STEP), F.col("step") - 0.5))
    at = lambda q: F.min(F.when(F.col("upto") > q * (F.col("rows") - 1), value))
    return placed.groupBy(*keys, "name", "rows").agg(at(0.25).alias("low"), at(0.75).alias("high"))


def limits(measures: DataFrame) -> DataFrame:
    """Lower and upper limits per (lang, source) from quantile sketches.

    ``measures`` has lang, source and the columns named in UPPER and LOWER. A
    sketch counts values in logarithmic steps, so sketches merge by adding and
    the same rows always give the same limits. The fewer documents a group has,
    the more its limits are those of its language.
    """
    names = sorted({*UPPER, *LOWER})
    each = measures.select("lang", "source", F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])))
    step = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.log(F.lit(STEP)))).alias("step")  # null: 0, the least
    counts = stored(each.groupBy("lang", "source", "name", step).agg(F.count("*").alias("n")))

    own, shared = _quartiles(counts, ["lang", "source"]), _quartiles(counts, ["lang"])
    shared = shared.select("lang", "name", F.col("low").alias("shared_low"), F.col("high").alias("shared_high"))
    weight = F.col("rows") / (F.col("rows") + LEAST_GROUP)
    mixed = own.join(shared, ["lang", "name"]).withColumns({
        "low": weight * F.col("low") + (1 - weight) * F.col("shared_low"),
        "high": weight * F.col("high") + (1 - weight) * F.col("shared_high"),
    })
    reach = lambda least: REACH * F.greatest(F.col("high") - F.col("low"), F.lit(least))
    fences = [F.max(F.when(F.col("name") == n, F.col("high") + reach(UPPER[n]))).alias(f"most_{n}") for n in UPPER]
    fences += [F.max(F.when(F.col("name") == n, F.col("low") - reach(LOWER[n]))).alias(f"least_{n}") for n in LOWER]
    return mixed.groupBy("lang", "source").agg(*fences)


def judge(measured: DataFrame, base_failed: Column) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows of ``measure``.

    Rows for which ``base_failed`` holds go and do not shape the limits; the
    others stay if every measure is within the limits of their group. Null
    languages and sources are groups of their own.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    rows = stored(
        measured.withColumns(
            {
                "base_failed": base_failed,
                "symbols_per_word": F.col("n_symbols") / words,
                "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
                "repeated_words": F.col("n_repeat_words") / words,
                "word_length": F.col("word_chars") / words,
                "group_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
                "group_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
            }
        )
    )
    grouped = rows.where(~F.col("base_failed")).withColumns({"lang": F.col("group_lang"), "source": F.col("group_source")})
    found = limits(grouped).withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    within = F.lit(True)
    for name in UPPER:
        within &= F.col(name) <= F.col(f"most_{name}")
    for name in LOWER:
        within &= F.col(name) >= F.col(f"least_{name}")
    joined = rows.join(found, ["group_lang", "group_source"], "left")
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    return joined.select(*measured.columns, "base_failed", kept.alias("kept"))
