"""Monthly parts of the order lines against a plain loop over the landing days."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from stratum.plans.merge_parts import keep_in_parts
from stratum.schema import SPECS
from stratum.sources.store import TableStore

DDL = ", ".join(f"{n} {t}" for n, t in SPECS["order_items"].columns) + ", landed_at timestamp_ntz"


def made_up_lines(days=9):
    rnd = random.Random(8)
    start = dt.datetime(2026, 1, 28)
    out = []
    for i in range(250):
        updated = start + dt.timedelta(hours=rnd.randint(0, 24 * days - 1))
        landed = updated + dt.timedelta(minutes=rnd.randint(1, 90), days=rnd.choice([0, 0, 0, 1, 2]))
        created = rnd.choice([None, start, start + dt.timedelta(days=5), start - dt.timedelta(days=40)])
        row = (rnd.choice([None, *range(40)]), i, 1, 1, None, None, created, rnd.choice([updated, updated, updated, None]), "Y", landed)
        out += [row] * rnd.choice([1, 1, 1, 2])
    return out


def loop(rows):
    """The daily loads one after the other."""
    month = lambda r: r[6] and r[6].date().replace(day=1)
    table, log = [], []
    for day in sorted({r[-1].date() for r in rows}):
        batch = [r for r in rows if r[-1].date() == day]
        if table:
            watermark = max((r[7] for r in table if r[7]), default=dt.datetime(1900, 1, 1))
            passed = [r for r in batch if r[7] and r[7] > watermark]
            best = {}
            for r in passed:
                order = (r[7], r[-1], r[6] is not None, -(r[6] or dt.datetime.min).timestamp() if r[6] else 0)
                if r[0] is not None and (r[0] not in best or order > best[r[0]][0]):
                    best[r[0]] = (order, r)
            added = [r for _, r in best.values()] + [r for r in passed if r[0] is None]
            removed = [r for r in table if r[0] in best]
            kept = [r for r in table if r[0] not in best]
        else:
            added, removed, kept = batch, [], []
        before, minus, plus = (Counter(map(month, x)) for x in (table, removed, added))
        log += [(day, m, before[m], minus[m], plus[m], before[m] - minus[m] + plus[m]) for m in minus | plus]
        table = kept + added
    return sorted(table, key=str), sorted(log, key=str)


def test_parts_and_log_equal_the_daily_loads(spark, scratch):
    rows = made_up_lines()
    days = sorted({r[-1].date() for r in rows})
    want, want_log = loop(rows)
    feed = lambda until: spark.createDataFrame([r for r in rows if r[-1].date() <= until], DDL)
    columns = [c for c in feed(days[0]).columns]
    once, by_day = TableStore(spark, f"{scratch}/once"), TableStore(spark, f"{scratch}/days")
    paths = []
    for store, steps in ((once, days[-1:]), (by_day, [days[4], *days[6:]])):
        for until in steps:
            log, parts = keep_in_parts(store, feed(until), "order_items")
            paths.append({p: r["path"] for p, r in parts.listed().items()})
        assert sorted(map(tuple, log.collect()), key=str) == want_log
        assert sorted(map(tuple, parts.read().select(columns).collect()), key=str) == want
        sizes = {r["part"]: r["rows"] for r in parts.listed().values()}
        assert sizes == {p: parts.read([p]).count() for p in sizes}
    touched = {m.isoformat() if m else "none" for d, m, *_ in want_log if d == days[-1]}
    assert {p for p in paths[-1] if paths[-1][p] != paths[-2].get(p)} == touched
    again, _ = keep_in_parts(by_day, feed(days[-1]), "order_items")
    assert again.count() == len(want_log)
    late = (999, 1, 1, 1, None, None, None, days[0], "Y", dt.datetime.combine(days[0], dt.time(23, 59)))
    late = (*late[:7], dt.datetime.combine(days[0], dt.time(1)), *late[8:])
    rows.append(late)
    log, parts = keep_in_parts(by_day, feed(days[-1]), "order_items")
    assert sorted(map(tuple, log.collect()), key=str) == loop(rows)[1]
    assert parts.read().where(F.col("order_item_id") == 999).count() == 1
