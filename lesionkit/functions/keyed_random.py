"""Keyed random draws.

A draw is a pure function of a seed, a tag naming its purpose, and the key of
the row it belongs to. Results therefore never depend on partitioning, task
retries or row order, unlike ``rand()`` or ``randomSplit``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def _key_cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def keyed_hash(seed: int, tag: str | Column, *keys) -> Column:
    """A 64-bit hash of (seed, tag, keys)."""
    return F.xxhash64(F.lit(int(seed)), tag if isinstance(tag, Column) else F.lit(tag), *_key_cols(keys))


def uniform(seed: int, tag: str | Column, *keys) -> Column:
    """A draw uniform on (0, 1), from the top 52 bits of the keyed hash."""
    bits = F.shiftrightunsigned(keyed_hash(seed, tag, *keys), 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def bernoulli(seed: int, tag: str, p: float, *keys) -> Column:
    """True with probability ``p``."""
    return uniform(seed, tag, *keys) < F.lit(float(p))


def uniform_between(seed: int, tag: str, lo: float, hi: float, *keys) -> Column:
    """A draw uniform on (lo, hi)."""
    return F.lit(float(lo)) + (F.lit(float(hi)) - F.lit(float(lo))) * uniform(seed, tag, *keys)


def uniform_int(seed: int, tag: str, n: Column | int, *keys) -> Column:
    """An integer uniform on 0 .. n-1."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.least(F.floor(uniform(seed, tag, *keys) * n_col), n_col - 1).cast("long")


def beta_symmetric(seed: int, tag: str, alpha: float, *keys, attempts: int = 16) -> Column:
    """A draw from Beta(alpha, alpha) by Johnk's method over keyed attempts.

    Attempt i takes two uniforms u, v and accepts when u^(1/a) + v^(1/a) <= 1,
    giving x = u^(1/a) / (u^(1/a) + v^(1/a)). The first accepted attempt wins.
    Beta(1, 1) is the uniform draw itself. The chance that all attempts fail is
    small for alpha <= 1 (acceptance is at least pi/4 per attempt); the
    final fallback is 0.5. For alpha = 0.4 an attempt succeeds with chance
    about 0.85, so 16 attempts all fail with chance below 1e-12.
    """
    if math.isclose(alpha, 1.0):
        return uniform(seed, tag, *keys)
    inv = F.lit(1.0 / float(alpha))

    def attempt(i: Column) -> Column:
        draws = {n: uniform(seed, F.concat(F.lit(f"{tag}:{n}"), i.cast("string")), *keys) for n in ("u", "v")}
        return F.struct(*[F.pow(u, inv).alias(n) for n, u in draws.items()])

    tried = F.transform(F.sequence(F.lit(0), F.lit(attempts - 1)), attempt)
    taken = F.get(F.filter(tried, lambda t: t["u"] + t["v"] <= 1.0), F.lit(0))
    return F.coalesce(taken["u"] / (taken["u"] + taken["v"]), F.lit(0.5))
