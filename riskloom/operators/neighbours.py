"""Euclidean k-nearest-neighbour search without an all-pairs comparison.

The space is partitioned into cells with similar point counts. Each point first searches its own
cell, which gives an upper bound on the distance to its true neighbours, and then searches only the
other cells within that bound. The driver builds a bounded number of regions; if they are too large,
executors subdivide them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, uniform
from riskloom.operators import kd_tree
from riskloom.operators.joins import Lookup
from riskloom.operators.kd_tree import KdTree, find_k_nearest
from riskloom.operators.ordering import top_k
from riskloom.runtime import materialize, get_shuffle_partitions

# Pickle the k-d tree module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kd_tree)

DEFAULT_NEIGHBOURS = 5
# Searching only cells within half the bound halves the second pass and misses about 1% of neighbours.
APPROXIMATE_REACH = 0.5

_MAX_POINTS_PER_CELL = 4096
# Together, these cap the sample used to build the regions at about a million points.
_MAX_REGIONS = 65_536
_SAMPLES_PER_CELL = 16
# Sentinel radius that matches only the cell containing the point.
_OWN_CELL_ONLY = -1.0


def to_point_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in columns)
    )


def find_nearest_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    k: int = DEFAULT_NEIGHBOURS,
    *,
    reach: float = 1.0,
    row_id: str = "tx_id",
    cell_points: int = _MAX_POINTS_PER_CELL,
    max_regions: int = _MAX_REGIONS,
) -> DataFrame:
    """Find each row's `k` nearest neighbours, excluding the row itself.

    Returns the row ID with `neighbour_rank`, `neighbour_id` and `neighbour_distance`. The search is
    exact when `reach` is 1. Lower values skip cells beyond that fraction of a point's distance
    bound, and the returned neighbours are at most `1 / reach` times as far away as the true ones.
    """
    points = df.select(
        F.col(row_id).cast("long").alias("id"), to_point_array(columns).alias("point")
    )
    # Keep at most k + 1 duplicates of a point: enough neighbours for any row, including themselves.
    candidates = materialize(
        top_k(points, ["point"], ["id"], k + 1, "copy_no")
        .withColumn("is_crowded", F.count("*").over(Window.partitionBy("point")) > k)
        .drop("copy_no")
    )
    cells = _Cells.draw(candidates, cell_points, max_regions)
    pairs = _pair_duplicate_points(points, candidates).unionByName(
        _search_candidate_pairs(candidates, cells, k, reach)
    )
    non_self_pairs = pairs.where(F.col("id") != F.col("neighbour_id"))
    return top_k(
        non_self_pairs, ["id"], ["distance", "neighbour_id"], k, "neighbour_rank"
    ).select(
        F.col("id").alias(row_id),
        "neighbour_rank",
        "neighbour_id",
        F.col("distance").alias("neighbour_distance"),
    )


@dataclass(frozen=True)
class _Cells:
    """Spatial partitioning into `regions`, each a single cell or subdivided using its `sample` rows.

    Sampling only affects cell balance: every point belongs to exactly one cell.
    """

    regions: KdTree
    sample: DataFrame | None
    cell_points: int

    @classmethod
    def draw(
        cls, candidates: DataFrame, cell_points: int, max_regions: int
    ) -> "_Cells":
        n_candidates = candidates.count()
        n_cells = math.ceil(n_candidates / cell_points)

        def sample_points(n_partitions: int) -> DataFrame:
            is_sampled = (
                uniform("cells", DEFAULT_SEED, "id") * n_candidates
                < n_partitions * _SAMPLES_PER_CELL
            )
            return candidates.where(is_sampled).select("id", "point")

        region_sample = (
            sample_points(min(n_cells, max_regions))
            .toArrow()
            .sort_by("id")["point"]
            .to_numpy()
        )
        regions = KdTree(np.array(list(region_sample)), _SAMPLES_PER_CELL)
        if n_cells <= max_regions:
            return cls(regions, None, cell_points)
        return cls(
            regions,
            materialize(_assign_regions(sample_points(n_cells), regions)),
            cell_points,
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ID of the `cell` containing each row's `point`."""
        return self.within(_assign_regions(df, self.regions), F.lit(_OWN_CELL_ONLY))

    def within(self, df: DataFrame, radius: Column) -> DataFrame:
        """Expand rows whose `cell` is a region ID to one row per cell of that region within `radius`."""
        if self.sample is None:
            return df

        def subdivide_region(
            queries_pdf: pd.DataFrame, sample_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            if queries_pdf.empty:
                return pd.DataFrame()
            tree = KdTree(
                np.array(list(sample_pdf.sort_values("id")["point"])), _SAMPLES_PER_CELL
            )
            points = np.stack(queries_pdf["point"])
            radii = queries_pdf["radius"].to_numpy()
            return queries_pdf.assign(boxes=tree.boxes_per_point(points, radii))

        df = df.withColumn("radius", radius)
        queries, sample = _salt_hot_cells(df, self.sample, self.cell_points)
        schema = f"{queries.schema.toNullable().toDDL()}, boxes array<int>"
        return (
            _group_by_salted_cell(queries)
            .cogroup(_group_by_salted_cell(sample))
            .applyInPandas(subdivide_region, schema)
            .withColumn("box", F.explode("boxes"))
            .withColumn("cell", F.shiftleft(F.col("cell") + 1, 32) + F.col("box"))
            .drop("radius", "group", "n_groups", "boxes", "box")
        )


def _assign_regions(df: DataFrame, regions: KdTree) -> DataFrame:
    @F.pandas_udf("bigint")
    def find_region(point: pd.Series) -> pd.Series:
        return pd.Series(regions.home(np.stack(point)), dtype="int64")

    return df.withColumn("cell", find_region("point"))


def _pair_duplicate_points(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair rows that share a point with at least k other rows; these need no search."""
    duplicate_groups = (
        candidates.where("is_crowded")
        .groupBy("point")
        .agg(F.collect_list("id").alias("ids"))
    )
    return (
        Lookup.computed(duplicate_groups, ["point"])
        .join(points, "inner")
        .select(
            "id", F.explode("ids").alias("neighbour_id"), F.lit(0.0).alias("distance")
        )
    )


def _search_candidate_pairs(
    candidates: DataFrame, cells: _Cells, k: int, reach: float
) -> DataFrame:
    """Find each point's nearest candidates in every cell that could contain a neighbour.

    The point's own cell is searched for k + 1 matches, because one is the point itself.
    """
    regions = cells.regions

    def search_own_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(cell_pdf["point"])
        unbounded = np.full(len(cell_pdf), np.inf)
        ids, distances = find_k_nearest(
            points, points, cell_pdf["id"].to_numpy(), k + 1, unbounded
        )
        bound = distances[:, -1]
        other_cells = regions.boxes_per_point(
            points, bound * reach, skipped=cell_pdf["cell"].iloc[0]
        )
        return cell_pdf.assign(
            ids=list(ids),
            distances=list(distances),
            bound=bound,
            other_cells=other_cells,
        )

    def search_other_cell(
        queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        query_points = np.stack(queries_pdf["point"])
        points = np.stack(cell_pdf["point"])
        bound = queries_pdf["bound"].to_numpy()
        ids, distances = find_k_nearest(
            query_points, points, cell_pdf["id"].to_numpy(), k, bound
        )
        return queries_pdf[["id"]].assign(ids=list(ids), distances=list(distances))

    matches_ddl = "ids array<bigint>, distances array<double>"
    own_cell_matches = materialize(
        cells.place(candidates)
        .repartition(get_shuffle_partitions(candidates.sparkSession), "cell")
        .groupBy("cell")
        .applyInPandas(
            search_own_cell,
            f"id bigint, point array<double>, is_crowded boolean, cell bigint, {matches_ddl},"
            " bound double, other_cells array<int>",
        )
    )
    queries = own_cell_matches.where(~F.col("is_crowded"))
    region = F.explode(F.col("other_cells").cast("array<bigint>")).alias("cell")
    region_queries = queries.select(
        "id", "point", "bound", F.col("cell").alias("home"), region
    )
    salted_queries, salted_candidates = _salt_hot_cells(
        cells.within(region_queries, F.col("bound") * reach)
        .where("cell != home")
        .drop("home"),
        own_cell_matches.select("id", "point", "cell"),
        cells.cell_points,
    )
    other_cell_matches = (
        _group_by_salted_cell(salted_queries)
        .cogroup(_group_by_salted_cell(salted_candidates))
        .applyInPandas(search_other_cell, f"id bigint, {matches_ddl}")
    )
    return (
        queries.select(*other_cell_matches.columns)
        .unionByName(other_cell_matches)
        .select(
            "id",
            F.inline(F.arrays_zip("ids", "distances")).alias(
                "neighbour_id", "distance"
            ),
        )
        .where(F.col("distance") < math.inf)
    )


def _group_by_salted_cell(df: DataFrame) -> GroupedData:
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(n_partitions, "cell", "group").groupBy("cell", "group")


def _salt_hot_cells(
    queries: DataFrame, points: DataFrame, cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `group` salt that splits a hot cell's queries, replicating its points for each salt."""
    group_size = F.greatest(F.sum("n_hosts"), F.lit(cell_points))
    salts_per_cell = Lookup.computed(
        queries.select("cell", F.lit(1).alias("n_visitors"))
        .unionByName(
            points.select("cell", F.lit(1).alias("n_hosts")), allowMissingColumns=True
        )
        .groupBy("cell")
        .agg(F.ceil(F.sum("n_visitors") / group_size).alias("n_groups"))
        .where(F.col("n_groups") > 0),
        ["cell"],
    )
    salt = F.pmod(F.xxhash64("id"), F.col("n_groups"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))
    queries = salts_per_cell.join(queries, "inner").withColumn("group", salt)
    points = salts_per_cell.join(points, "inner").withColumn("group", all_salts)
    # Assign new attribute IDs to avoid ambiguity, as both sides of the cogroup share lineage.
    return queries.toDF(*queries.columns), points.toDF(*points.columns)
