"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count and is replicated in full as many times as fit in that
target. The remainder is sampled: each document has its own inclusion probability and is ranked by
the odds of a uniform draw divided by its inclusion odds, and the lowest ranks are selected. The
sample size in words is fixed in advance, so a source deviates from its target by at most half a
document. Since that document may be very large, the cutoff is then adjusted for documents no
longer than the deviation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, uniform
from riskloom.llm.text import count_words, text_or_empty
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import (
    RANGE_BUCKET_COLUMN,
    add_row_numbers,
    add_running_totals,
)
from riskloom.runtime import materialize, get_shuffle_partitions

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_SOURCE_KEYS = ["source_key"]
_MIN_PROBABILITY = 2.0**-53
# Lower than any rank possible once probabilities are clamped by `_MIN_PROBABILITY`.
_MIN_RANK = -100.0


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles `weights` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged_df = sources.withColumn("is_unnamed", F.col("source").isNull())
        weight = F.lit([float(w) for w in weights])[F.col("turn") % len(weights)]
        numbered_df = add_row_numbers(flagged_df, ["is_unnamed", "source"], "turn")
        return numbered_df.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class SourceMixer:
    """Allocates a budget of `total_share` times the corpus word count across sources by weight.

    No source or document is used more than `max_copies` times; any excess is redistributed to the
    other sources. Within a source, inclusion probabilities scale with document size to the power
    of `size_power`: 0 makes them uniform, and 1 proportional to size.

    Documents need a `source` column, in which null counts as a separate source. Documents with no
    words use no budget and are never emitted. Random draws are a hash of the document id and text,
    so results are deterministic and rows with the same id and text are sampled as one document.
    """

    weighting: Weighting
    total_share: float = 1.0
    max_copies: int = 2
    size_power: float = 0.5
    seed: int = DEFAULT_SEED

    def report(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: `doc_id`, `source`, `size` in words, the source's
        `source_size` and `target`, and the document's number of `copies` and words `taken`.
        """
        doc_stats = materialize(self._measure(docs))
        allocated_df = (
            self._plan(doc_stats).join(doc_stats).withColumn("copies", _copy_count())
        )
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return allocated_df.select(
            "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row once per sampled copy, with all columns. The text is never shuffled."""
        doc_stats = materialize(self._measure(docs))
        docs_with_stats = self._measure(docs, F.struct("*").alias("document"))
        copies = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
        allocated_df = self._plan(doc_stats).join(docs_with_stats, keys_from=doc_stats)
        return allocated_df.select("document", copies).select("document.*")

    def _measure(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        source = F.col("source").cast("string")
        doc_stats = docs.select(
            "doc_id",
            source.alias("source"),
            F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
            count_words(text_or_empty()).alias("size"),
            uniform("mix", self.seed, "doc_id", text_or_empty()).alias("draw"),
            *extra_cols,
        )
        # Round up to integers so that sums are order-independent and exactly reproducible.
        return doc_stats.withColumn("appeal", F.ceil(F.pow("size", self.size_power)))

    def _plan(self, doc_stats: DataFrame) -> Lookup:
        """Build a lookup of each source's `target`, `whole_copies` and sampling rank cutoffs."""
        source_sizes = doc_stats.groupBy(*_SOURCE_KEYS, "source").agg(
            F.sum("size").alias("source_size"),
            F.sum(F.col("size").cast("decimal(19)") * F.col("appeal")).alias(
                "appeal_mass"
            ),
        )
        whole_copies = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        words_to_sample = F.col("target") - whole_copies * F.col("source_size")
        sources = Lookup.computed(
            self._add_targets(
                materialize(self.weighting(materialize(source_sizes)))
            ).select(
                *_SOURCE_KEYS,
                "source_size",
                "target",
                whole_copies.alias("whole_copies"),
                words_to_sample.alias("words_to_draw"),
                F.try_divide(words_to_sample, "appeal_mass").alias("chance_per_appeal"),
            ),
            _SOURCE_KEYS,
        )
        is_candidate = (F.col("words_to_draw") > 0) & (F.col("size") > 0)
        candidates = sources.join(doc_stats).filter(is_candidate)
        cutoffs = Lookup.computed(
            _find_rank_cutoff(candidates, _sampling_rank()), _SOURCE_KEYS
        )
        short_doc_cutoffs = _find_rank_cutoff(
            cutoffs.join(candidates, keys_from=doc_stats).filter(
                _fits_in_shortfall() | (_sampling_rank() <= F.col("last_rank"))
            ),
            F.when(_fits_in_shortfall(), _sampling_rank()).otherwise(_MIN_RANK),
        ).select(*_SOURCE_KEYS, F.col("last_rank").alias("last_short_rank"))
        plan = sources.table.join(cutoffs.table, _SOURCE_KEYS, "left").join(
            short_doc_cutoffs, _SOURCE_KEYS, "left"
        )
        return Lookup.computed(plan, _SOURCE_KEYS)

    def _add_targets(self, sources: DataFrame) -> DataFrame:
        """Allocate the word budget by weight, redistributing until no source exceeds its limit."""
        limit = (self.max_copies * F.col("source_size")).cast("double")
        weight = F.col("weight")
        words_per_weight = 0.0
        while True:
            is_capped = limit < words_per_weight * weight
            n_words, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
                F.sum(F.when(~is_capped, weight.cast("decimal(28, 14)"))),
            ).first()
            if not uncapped_weight:
                break
            remaining_budget = (
                self.total_share * n_words - self.max_copies * capped_words
            )
            next_words_per_weight = remaining_budget / float(uncapped_weight)
            if next_words_per_weight <= words_per_weight:
                break
            words_per_weight = next_words_per_weight
        return sources.withColumn("target", F.least(limit, words_per_weight * weight))


def _sampling_rank() -> Column:
    """Return the log odds ratio of a document's uniform draw to its inclusion probability."""

    def log_odds(prob: Column) -> Column:
        prob = F.least(
            F.greatest(prob, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
        )
        return F.log(prob / (1 - prob))

    return log_odds(F.col("draw")) - log_odds(
        F.col("appeal") * F.col("chance_per_appeal")
    )


def _find_rank_cutoff(candidates: DataFrame, rank: Column) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to `words_to_draw`.

    Returns the cutoff as `last_rank` and the absolute error in words as `miss`.
    """
    # Ranks are logistic noise, so no bucket holds more than a quarter of a task's share of rows.
    buckets_per_unit = get_shuffle_partitions(candidates.sparkSession)
    ranked_df = materialize(
        candidates.groupBy(*_SOURCE_KEYS, "words_to_draw", rank.alias("rank"))
        .agg(F.sum("size").alias("size"))
        .withColumn(RANGE_BUCKET_COLUMN, F.floor(F.col("rank") * buckets_per_unit))
    )
    is_sampled = F.col("running_size") - F.col("size") / 2 <= F.col("words_to_draw")
    sampled_words = F.sum(F.when(is_sampled, F.col("size")).otherwise(0))
    return (
        add_running_totals(ranked_df, _SOURCE_KEYS, "rank", ["size"])
        .groupBy(*_SOURCE_KEYS)
        .agg(
            F.max(F.when(is_sampled, F.col("rank"))).alias("last_rank"),
            F.abs(sampled_words - F.max("words_to_draw")).alias("miss"),
        )
    )


def _fits_in_shortfall() -> Column:
    return F.col("size") <= F.col("miss")


def _copy_count() -> Column:
    cutoff = F.when(_fits_in_shortfall(), F.col("last_short_rank")).otherwise(
        F.col("last_rank")
    )
    is_sampled = F.coalesce(_sampling_rank() <= cutoff, F.lit(False))
    return F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("long")
    ).otherwise(0)
