"""Repeatable pseudo-random draws as column expressions.

A draw is a function of (seed, tag, key): the first 32 bits of
md5("seed:tag:key"). It doesn't depend on partitioning or task order, so a
generated table is the same on 1 or 1000 executors, and the same values can
be computed in SQL on any engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 4294967296  # 2**32 distinct draws


def _key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw_bits(seed: int, tag: str, key: Column | str) -> Column:
    """A uniform whole number in [0, 2**32) for each key."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _key(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_int(seed: int, tag: str, key: Column | str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(draw_bits(seed, tag, key) * F.lit(hi - lo + 1) / F.lit(_SPAN))).cast("bigint")


def seeded_real(seed: int, tag: str, key: Column | str, lo: float, hi: float) -> Column:
    """A uniform real in [lo, hi)."""
    return F.lit(lo) + draw_bits(seed, tag, key).cast("double") / F.lit(float(_SPAN)) * F.lit(hi - lo)


def seeded_choice(seed: int, tag: str, key: Column | str, values: Sequence[str],
                  weights: Sequence[float] | None = None) -> Column:
    """One of `values`, uniformly or by the given weights."""
    if not weights:
        idx = seeded_int(seed, tag, key, 1, len(values))
        return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))
    total = float(sum(weights))
    u = draw_bits(seed, tag, key).cast("double") / F.lit(float(_SPAN))
    out = F.lit(values[-1])
    acc = 0.0
    branches = []
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        branches.append((acc, v))
    for bound, v in reversed(branches):
        out = F.when(u < F.lit(bound), F.lit(v)).otherwise(out)
    return out


def padded_id(prefix: str, n: Column | str, width: int) -> Column:
    """prefix + n zero-padded to `width` digits; longer numbers keep all digits."""
    return F.format_string(f"{prefix}%0{width}d", _key(n).cast("bigint"))


def offset_time(start: str, days: Column, seconds: Column) -> Column:
    """`start` (a 'yyyy-MM-dd' day) plus whole days and seconds, as a time without zone."""
    base = F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))
    return base + F.make_dt_interval(secs=(days * 86400 + seconds).cast("decimal(18,6)"))
