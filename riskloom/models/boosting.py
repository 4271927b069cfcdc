"""Distributed gradient-boosted trees with logistic loss, trained in few passes over the data.

MLlib's boosting applies no shrinkage to its first tree and needs one pass per level, tree and
model. This implementation bins the features once. In each pass, tasks build gradient and Hessian
histograms by fit, tree, node, feature and bin. The histograms are shuffled and merged, and only the
best splits are collected to the driver.

Any number of fits can share a pass. Tree construction is also pipelined: a new tree starts in every
pass, so 100 trees of depth 10 take 109 passes instead of 1,000. As a result, a tree's upper splits
are chosen before the few preceding trees are complete, but its final splits and all its leaf values
are computed afterwards.
"""

import itertools
import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, random_below
from riskloom.functions.scores import sigmoid
from riskloom.models import trees
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import (
    N_BINS,
    NODE_DTYPE,
    SPLIT_DTYPE,
    GrowingTree,
    RegularizationParams,
    predict_leaves,
)
from riskloom.runtime import Key, materialize, run_concurrently

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BIN_EDGE_SAMPLE_ROWS = 20_000
_TREES_PER_CHECKPOINT = 10
_BLOCK_ROWS = 2**18
# Below this row count, the overhead of an extra task outweighs the added parallelism.
_MIN_TASK_ROWS = 100_000
_CELLS_PER_MERGE_TASK = 500_000
# Derivatives are rounded to multiples of this step so their sums are exact in any order. This makes
# the model independent of partitioning and task completion order.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble that predicts log-odds by summing one leaf value from each tree.

    The first tree is a single leaf that holds the base score.
    """

    inputs: Sequence[str]
    trees: Sequence[np.ndarray]

    @classmethod
    def from_table(cls, nodes_df: DataFrame, inputs: Sequence[str]) -> "BoostedTrees":
        """Load a model from a DataFrame produced by `to_table`."""
        nodes_pdf = nodes_df.toArrow().to_pandas().sort_values(["tree_no", "node_no"])
        nodes = np.array(
            nodes_pdf[list(NODE_DTYPE.names)].to_records(index=False), NODE_DTYPE
        )
        return cls(
            tuple(inputs),
            np.split(nodes, np.flatnonzero(nodes_pdf["node_no"] == 0)[1:]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with `tree_no`, `node_no` and the `NODE_DTYPE` fields."""
        nodes = np.concatenate(self.trees)
        sizes = [len(tree) for tree in self.trees]
        index_cols = {
            "tree_no": np.repeat(np.arange(len(sizes)), sizes),
            "node_no": np.concatenate([np.arange(size) for size in sizes]),
        }
        return spark.createDataFrame(
            pa.table(
                index_cols | {name: nodes[name].copy() for name in NODE_DTYPE.names}
            )
        )

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, as each feature's fraction of the total split gain."""
        nodes = np.concatenate(self.trees)
        gains = np.bincount(nodes["input_no"], nodes["gain"], len(self.inputs))
        return dict(
            zip(self.inputs, (gains / (gains.sum() or 1)).tolist(), strict=True)
        )

    def predict(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a fraud probability column. After rebalancing, it is an uncalibrated ranking score."""
        all_trees = self.trees

        @F.arrow_udf("double")
        def predict_log_odds(*columns: pa.Array) -> pa.Array:
            x = np.array([np.asarray(column, dtype=float) for column in columns])
            return pa.array(_add_tree_predictions(np.zeros(x.shape[1]), all_trees, x))

        return df.withColumn(output_col, predict_log_odds(*self.inputs)).withColumn(
            output_col, sigmoid(F.col(output_col))
        )


@dataclass(frozen=True)
class Booster:
    """Boosting hyperparameters. Call an instance to fit a model on a non-empty training set.

    `input_share` is the fraction of features sampled per tree. `balanced` gives both classes the
    same total weight. Trees are not pipelined when `passes_per_tree` is at least `max_depth`.
    """

    max_depth: int
    learning_rate: float
    n_trees: int = 100
    max_leaves: int | None = None
    input_share: float = 1.0
    balanced: bool = False
    penalties: RegularizationParams = field(default_factory=RegularizationParams)
    passes_per_tree: int = 1
    seed: int = DEFAULT_SEED

    def __call__(self, train_set: TrainingSet) -> BoostedTrees:
        return fit_together({None: (self, train_set)})[None]

    @property
    def n_passes(self) -> int:
        return (self.n_trees - 1) * self.passes_per_tree + self.max_depth

    def trees_to_begin(self, pass_no: int, n_inputs: int) -> list[GrowingTree]:
        """Return the tree scheduled to start in this pass, if any, with its sampled features."""
        tree_no, pass_offset = divmod(pass_no, self.passes_per_tree)
        if pass_offset or tree_no >= self.n_trees:
            return []
        shuffled = np.random.default_rng([self.seed, tree_no]).permutation(n_inputs)
        return [
            GrowingTree(np.sort(shuffled[: math.ceil(self.input_share * n_inputs)]))
        ]


def fit_together(
    wanted: Mapping[Key, tuple[Booster, TrainingSet]],
) -> dict[Key, BoostedTrees]:
    """Fit each booster on its training set, sharing passes over the data across all fits."""
    if not wanted:
        return {}
    boosters, train_sets = zip(*wanted.values(), strict=True)
    spark = train_sets[0].rows.sparkSession
    n_tasks = tasks_per_pass(train_sets)
    edges = run_concurrently(
        spark, {i: partial(_compute_bin_edges, s) for i, s in enumerate(train_sets)}
    )
    blocks_df = materialize(_partition_blocks(train_sets, edges, n_tasks))

    fits = [_init_fit_state(*spec) for spec in wanted.values()]
    checkpointed_trees = [[] for _ in fits]
    for pass_no in range(max(booster.n_passes for booster in boosters)):
        for booster, fit in zip(boosters, fits, strict=True):
            fit.growing += booster.trees_to_begin(pass_no, fit.n_inputs)
        _grow_one_level(blocks_df, boosters, fits, n_tasks)
        if any(len(fit.finished) > _TREES_PER_CHECKPOINT for fit in fits):
            blocks_df = materialize(
                blocks_df.mapInArrow(
                    partial(_update_log_odds, fits=fits), blocks_df.schema
                )
            )
            checkpointed_trees = [
                previous + fit.finished
                for previous, fit in zip(checkpointed_trees, fits, strict=True)
            ]
            fits = [replace(fit, finished=[]) for fit in fits]

    def build_model(fit_no: int) -> BoostedTrees:
        all_trees = checkpointed_trees[fit_no] + fits[fit_no].finished
        return BoostedTrees(
            train_sets[fit_no].inputs,
            [_unbin_thresholds(nodes, edges[fit_no]) for nodes in all_trees],
        )

    return {key: build_model(fit_no) for fit_no, key in enumerate(wanted)}


def tasks_per_pass(train_sets: Sequence[TrainingSet]) -> int:
    """Choose the task count from the data size and core count. It does not affect the models."""
    n_cores = train_sets[0].rows.sparkSession.sparkContext.defaultParallelism
    n_usable_cores = min(
        n_cores, sum(train_set.n_rows for train_set in train_sets) // _MIN_TASK_ROWS
    )
    return max(n_usable_cores, *(train_set.n_partitions for train_set in train_sets))


@dataclass
class _FitState:
    """Training state of one model. `finished` holds completed trees not yet in the stored log-odds."""

    n_inputs: int
    fraud_weight: float
    finished: list[np.ndarray]
    growing: list[GrowingTree] = field(default_factory=list)

    def open_block(self, block: Mapping[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Decode a block into its feature-major bin matrix and the current log-odds of its rows."""
        bins = np.frombuffer(block["bins"], np.uint8).reshape(self.n_inputs, -1)
        leaf_values = (
            nodes["value"].take(trees.predict_binned_leaves(nodes, bins))
            for nodes in self.finished
        )
        return bins, sum(leaf_values, np.frombuffer(block["log_odds"]))

    def derivatives(self, is_fraud: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        probability = np.exp(-np.logaddexp(0, -log_odds))
        grad_hess = probability - is_fraud + 1j * probability * (1 - probability)
        return (
            np.rint(
                grad_hess
                * np.where(
                    is_fraud,
                    self.fraud_weight / _QUANTIZATION_STEP,
                    1 / _QUANTIZATION_STEP,
                )
            )
            * _QUANTIZATION_STEP
        )


def _init_fit_state(booster: Booster, train_set: TrainingSet) -> _FitState:
    """Start a fit at the weighted fraud log-odds, smoothed to stay finite for single-class data."""
    weight = train_set.fraud_weight if booster.balanced else 1.0
    base_tree = trees.create_leaves(0, 1)
    base_tree["value"] = math.log(
        (weight * train_set.n_frauds + 0.5) / (train_set.n_genuine + 0.5)
    )
    return _FitState(len(train_set.inputs), weight, [base_tree])


def _grow_one_level(
    blocks_df: DataFrame,
    boosters: Sequence[Booster],
    fits: Sequence[_FitState],
    n_tasks: int,
) -> None:
    """Split the open nodes of all growing trees in one pass, and finalize trees at max depth."""
    shapes = {
        (fit_no, tree_no): (
            boosters[fit_no].penalties,
            len(tree.nodes),
            tree.first_open,
            tree.input_nos,
        )
        for fit_no, fit in enumerate(fits)
        for tree_no, tree in enumerate(fit.growing)
    }
    n_cells = N_BINS * sum(
        (n_nodes - first_open) * len(input_nos)
        for _, n_nodes, first_open, input_nos in shapes.values()
    )
    n_shuffled_cells = n_cells * math.ceil(n_tasks / len(fits))
    key_schema = "fit_no int, tree_no int"
    splits_df = (
        blocks_df.mapInArrow(
            partial(_build_histograms, fits=fits),
            f"{key_schema}, filled binary, sums binary",
        )
        .repartition(
            min(n_tasks, 1 + n_shuffled_cells // _CELLS_PER_MERGE_TASK),
            "fit_no",
            "tree_no",
        )
        .mapInArrow(
            partial(_find_splits, shapes=shapes),
            f"{key_schema}, totals binary, splits binary",
        )
    )
    for fit_no, tree_no, totals, splits in splits_df.collect():
        booster, tree = boosters[fit_no], fits[fit_no].growing[tree_no]
        max_leaves = booster.max_leaves or 2**booster.max_depth
        totals = tree.grow(
            np.frombuffer(totals, complex),
            np.frombuffer(splits, SPLIT_DTYPE),
            max_leaves,
        )
        tree.nodes["value"] = booster.learning_rate * booster.penalties.leaf_values(
            totals
        )
    for booster, fit in zip(boosters, fits, strict=True):
        if fit.growing and fit.growing[0].depth == booster.max_depth:
            fit.finished.append(fit.growing.pop(0).nodes)


def _build_histograms(
    batches: Iterator[pa.RecordBatch], fits: Sequence[_FitState]
) -> Iterator[pa.RecordBatch]:
    """Build one partition's histograms for each growing tree, omitting zero cells."""
    sums = {}
    for block in _iter_records(batches):
        fit = fits[block["fit_no"]]
        bins, log_odds = fit.open_block(block)
        derivatives = fit.derivatives(np.frombuffer(block["labels"], bool), log_odds)
        bins_per_feature = (bins.max(axis=1) + 1).tolist()
        for tree_no, tree in enumerate(fit.growing):
            if (key := (block["fit_no"], tree_no)) not in sums:
                sums[key] = tree.empty_sums()
            tree.add_rows(sums[key], bins, bins_per_feature, derivatives)
    sparse_sums = {}
    for key, cells in sums.items():
        nonzero_mask = cells != 0
        sparse_sums[key] = np.packbits(nonzero_mask), cells[nonzero_mask]
    yield _to_tree_batch(sparse_sums, "filled", "sums")


def _find_splits(
    batches: Iterator[pa.RecordBatch], shapes: Mapping
) -> Iterator[pa.RecordBatch]:
    """Merge the per-partition histograms and yield each tree's node totals and best splits."""
    sums = defaultdict(complex)
    for record in _iter_records(batches):
        nonzero_mask = np.unpackbits(np.frombuffer(record["filled"], np.uint8)).view(
            bool
        )
        cells = np.zeros(len(nonzero_mask), complex)
        cells[nonzero_mask] = np.frombuffer(record["sums"], complex)
        sums[record["fit_no"], record["tree_no"]] += cells
    results = {}
    for key, cells in sums.items():
        penalties, n_nodes, first_open, input_nos = shapes[key]
        shape = (n_nodes - first_open, len(input_nos), N_BINS)
        histograms = cells[n_nodes : n_nodes + math.prod(shape)].reshape(shape)
        results[key] = cells[:n_nodes], penalties.best_splits(histograms)
    yield _to_tree_batch(results, "totals", "splits")


def _update_log_odds(
    batches: Iterator[pa.RecordBatch], fits: Sequence[_FitState]
) -> Iterator[pa.RecordBatch]:
    """Add the finished trees' predictions to the stored log-odds so later passes can skip them."""
    for batch in batches:
        log_odds = [
            fits[block["fit_no"]].open_block(block)[1].tobytes()
            for block in _iter_records([batch])
        ]
        yield batch.drop_columns("log_odds").append_column(
            "log_odds", pa.array(log_odds, "binary")
        )


def _compute_bin_edges(train_set: TrainingSet) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a deterministic sample.

    Low-cardinality features use their distinct values; the rest use quantiles.
    """
    downsample_factor = math.ceil(train_set.n_rows / _BIN_EDGE_SAMPLE_ROWS)
    sample_df = train_set.rows.where(
        random_below(downsample_factor, "bins", DEFAULT_SEED, "tx_id") == 0
    )
    edges = []
    for column in sample_df.select(*train_set.inputs).toArrow().columns:
        values = np.sort(np.asarray(column, dtype=float))
        thresholds = np.unique(values)
        if len(thresholds) >= N_BINS:
            thresholds = np.unique(values[np.arange(1, N_BINS) * len(values) // N_BINS])
        edges.append(thresholds)
    return edges


def _partition_blocks(
    train_sets: Sequence[TrainingSet], edges: Mapping, n_tasks: int
) -> DataFrame:
    """Build the blocks of all fits, in fit order, in partitions with roughly equal row counts.

    A task emits histograms for every fit it has rows for, so each fit is confined to few partitions.
    """
    rows_per_task = max(1, sum(train_set.n_rows for train_set in train_sets)) / n_tasks
    assigned_dfs, fit_offset = [], 0
    for fit_no, train_set in enumerate(train_sets):
        partition_offset = F.spark_partition_id() * (
            train_set.n_rows / train_set.n_partitions
        )
        task_no = F.floor(
            (fit_offset + partition_offset + F.col("middle")) / rows_per_task
        ).cast("int")
        chunks_df = _to_binned_chunks(train_set, edges[fit_no], fit_no)
        assigned_dfs.append(
            chunks_df.withColumn("task_no", F.least(task_no, F.lit(n_tasks - 1)))
        )
        fit_offset += train_set.n_rows
    partitioned_df = (
        reduce(DataFrame.union, assigned_dfs)
        .repartitionById(n_tasks, "task_no")
        .sortWithinPartitions("fit_no")
        .select("fit_no", "n_rows", "values")
    )
    to_blocks = partial(
        _to_blocks, block_rows=rows_per_task / math.ceil(rows_per_task / _BLOCK_ROWS)
    )
    return partitioned_df.mapInArrow(
        to_blocks, "fit_no int, bins binary, labels binary, log_odds binary"
    )


def _to_binned_chunks(
    train_set: TrainingSet, edges: Sequence[np.ndarray], fit_no: int
) -> DataFrame:
    """Pack a fit's labels and binned features into one chunk per Arrow batch, one byte per value.

    `middle` is the offset of the chunk's middle row within its partition.
    """

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for batch in batches:
            labels, *columns = (
                np.asarray(column, dtype=float) for column in batch.columns
            )
            bins = [np.searchsorted(*pair) for pair in zip(edges, columns, strict=True)]
            values = np.array([labels != 0, *bins], np.uint8).tobytes()
            midpoint = row_offset + len(labels) // 2
            yield pa.record_batch(
                {"middle": [midpoint], "n_rows": [len(labels)], "values": [values]}
            )
            row_offset += len(labels)

    df = train_set.rows.select("is_fraud", *train_set.inputs)
    chunks_df = df.mapInArrow(
        bin_partition, "middle bigint, n_rows bigint, values binary"
    )
    return chunks_df.select(F.lit(fit_no).alias("fit_no"), "*")


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: float
) -> Iterator[pa.RecordBatch]:
    """Concatenate each fit's chunks into blocks of about `block_rows` rows, with log-odds of 0."""

    def build_block(fit_no: int, chunks: Sequence[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(chunks, axis=1)
        arrays = values[1:], values[0].astype(bool), np.zeros(values.shape[1])
        columns = [
            pa.array([fit_no], "int32"),
            *([array.tobytes()] for array in arrays),
        ]
        return pa.record_batch(columns, ["fit_no", "bins", "labels", "log_odds"])

    for fit_no, records in itertools.groupby(
        _iter_records(batches), lambda chunk: chunk["fit_no"]
    ):
        chunks, n_rows = [], 0
        for chunk in records:
            chunks.append(
                np.frombuffer(chunk["values"], np.uint8).reshape(-1, chunk["n_rows"])
            )
            if (n_rows := n_rows + chunk["n_rows"]) >= block_rows:
                yield build_block(fit_no, chunks)
                chunks, n_rows = [], 0
        if chunks:
            yield build_block(fit_no, chunks)


def _unbin_thresholds(nodes: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return a copy of the tree with thresholds converted from bin indices to feature values."""
    nodes = nodes.copy()
    for node in nodes:
        if node["threshold"] < np.inf:
            node["threshold"] = edges[node["input_no"]][int(node["threshold"])]
    return nodes


def _add_tree_predictions(
    log_odds: np.ndarray, ensemble: Sequence[np.ndarray], x: np.ndarray
) -> np.ndarray:
    return sum(
        (nodes["value"][predict_leaves(nodes, x)] for nodes in ensemble), log_odds
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_tree_batch(
    arrays: Mapping[tuple[int, int], Sequence[np.ndarray]], *value_cols: str
) -> pa.RecordBatch:
    keys = [pa.array([key[i] for key in arrays], "int32") for i in range(2)]
    values = [
        pa.array([pair[i].tobytes() for pair in arrays.values()], "binary")
        for i in range(2)
    ]
    return pa.record_batch([*keys, *values], ["fit_no", "tree_no", *value_cols])
