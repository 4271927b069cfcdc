"""Split a stored table into loads for backfilling an incremental or streaming job.

Splits are deterministic, so an interrupted backfill can resume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, random_below, random_long
from riskloom.runtime import limit_partitions_to_cores

DEFAULT_LOADS = 3

_SAMPLES_PER_LOAD = 100


def ascending_loads(
    rows: DataFrame, column: str, n_loads: int = DEFAULT_LOADS
) -> list[DataFrame]:
    """Split all rows into similarly sized, ascending ranges of a non-null numeric column."""
    sample_key = random_long("load", DEFAULT_SEED, column)
    sampled_rows = (
        limit_partitions_to_cores(rows.select(column))
        .orderBy(sample_key)
        .take(_SAMPLES_PER_LOAD * n_loads)
    )
    sample = sorted(value for (value,) in sampled_rows)
    upper_bounds = [
        sample[len(sample) * i // n_loads] for i in range(1, n_loads) if sample
    ]
    loads = []
    for upper_bound in upper_bounds:
        loads.append(rows.filter(F.col(column) <= upper_bound))
        rows = rows.filter(F.col(column) > upper_bound)
    return [*loads, rows]


def mixed_loads(
    rows: DataFrame, column: str, n_loads: int = DEFAULT_LOADS
) -> list[DataFrame]:
    """Split all rows into pseudo-random loads; rows with the same `column` value share a load."""
    load_no = random_below(n_loads, "load", DEFAULT_SEED, column)
    return [rows.filter(load_no == i) for i in range(n_loads)]
