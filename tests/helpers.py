"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

FEED_DDL = (
    "id bigint, val string, updated_timestamp timestamp_ntz, landed_at timestamp_ntz"
)
START = datetime(2025, 3, 1, 0, 0, 0)


def random_feed(seed: int, rows: int = 60, keys: int = 6, days: int = 8) -> list[tuple]:
    """Change rows of a made-up entity: a few keys, a NULL key now and then,
    NULL timestamps, exact duplicates, replays landed days later, and late
    rows. Landing times are distinct, so no two rows tie on (updated, landed)."""
    rnd = random.Random(seed)
    out = []
    used_landed = set()
    for i in range(rows):
        key = rnd.choice([None] + list(range(1, keys + 1))) if rnd.random() < 0.15 else rnd.randint(1, keys)
        upd = START + timedelta(hours=rnd.randint(0, days * 24 - 1), minutes=rnd.randint(0, 59))
        lag = timedelta(minutes=rnd.randint(1, 90)) if rnd.random() < 0.8 else timedelta(days=rnd.randint(1, 3))
        landed = upd + lag
        while landed in used_landed:
            landed += timedelta(microseconds=1)
        used_landed.add(landed)
        ts = None if rnd.random() < 0.07 else upd
        out.append((key, f"v{i}", ts, landed))
        if rnd.random() < 0.08:  # the same change delivered again later
            again = landed + timedelta(days=rnd.randint(0, 2), seconds=rnd.randint(1, 999))
            while again in used_landed:
                again += timedelta(microseconds=1)
            used_landed.add(again)
            out.append((key, f"v{i}", ts, again))
    return out


def day_of(ts: datetime) -> datetime:
    return datetime(ts.year, ts.month, ts.day)


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples with NULLs ordered first, for set comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, Decimal):
            return Decimal(v).normalize()
        return v

    tuples = [tuple(norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(tuples, key=lambda r: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in r))
