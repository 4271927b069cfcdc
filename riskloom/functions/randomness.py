"""Deterministic pseudorandom values derived from a row's key.

`rand(seed)` depends on partitioning and row order, so a retried task can produce different values.
Hashing the key gives the same value on every attempt and every cluster. `namespace` separates the
random streams, so a row's fold, noise and shuffle position are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 0


def random_long(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Distinct values of a single integer key never collide."""
    return F.xxhash64(F.lit(f"{namespace}/{seed}"), *key_cols)


def random_below(
    upper_bound: int, namespace: str, seed: int, *key_cols: Column | str
) -> Column:
    """Return a uniform integer in [0, `upper_bound`)."""
    return F.pmod(random_long(namespace, seed, *key_cols), F.lit(upper_bound))


def uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(random_long(namespace, seed, *key_cols), 11) / float(
        2**53
    )


def normal(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a standard normal value using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(f"{namespace}/radius", seed, *key_cols)))
    return radius * F.cos(2 * math.pi * uniform(f"{namespace}/angle", seed, *key_cols))
