"""Seeded randomness that depends only on values, never on partitioning.

``rand(seed)`` in Spark depends on how rows are laid out in partitions, so a
re-run after a lost executor or a repartition could give other values.  Here a
random number is a hash of ``seed:part1:part2...``: the first eight hex digits
of its MD5, read as an unsigned 32-bit integer.  The same text hashed by any
SQL engine with MD5 (DuckDB: ``('0x' || substr(md5(s), 1, 8))::BIGINT``) gives
the same number, so results can be checked independently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def hash_key(seed, *parts) -> Column:
    """Text ``seed:part1:...`` that identifies one random draw."""
    cols = [F.lit(str(seed))] + [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def hash_u32(seed, *parts) -> Column:
    """Unsigned 32-bit integer (as bigint) drawn from ``seed`` and ``parts``."""
    return F.conv(F.substring(F.md5(hash_key(seed, *parts)), 1, 8), 16, 10).cast("bigint")


def uniform(seed, *parts) -> Column:
    """Uniform double in [0, 1)."""
    return hash_u32(seed, *parts) / F.lit(TWO_32)


def uniform_open(seed, *parts) -> Column:
    """Uniform double in (0, 1), safe for ``log``."""
    return (hash_u32(seed, *parts) + F.lit(0.5)) / F.lit(TWO_32)


def normal(seed, *parts) -> Column:
    """Standard normal double by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform_open(seed, *parts, "u1")
    u2 = uniform_open(seed, *parts, "u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def integers(seed, low: int, high: int, *parts) -> Column:
    """Whole number in [low, high)."""
    return (F.lit(low) + F.floor(uniform(seed, *parts) * F.lit(high - low))).cast("bigint")
