"""What a team that can check only k cards a day gets out of a model.

Cards are ranked each day by their highest score, ties by lower `card_id`. Precision is always
divided by k, even on a day with fewer cards, because the team's time is spent either way.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.column_names import takes_column_names
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import top_k
from riskloom.operators.ranking_metrics import filter_valid_scores
from riskloom.operators.row_features import filter_with_card_and_date
from riskloom.runtime import materialize
from riskloom.schemas import SCORE_GROUPS

DAILY_CAPACITY = 100

# Days that are played through together. A group then needs at most k * 31 * 32 / 2 candidates.
_DAYS_PER_BLOCK = 31


def card_days(scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Per card and day: `max_score`, and `any_fraud`, which need not be the same transaction."""
    return (
        filter_with_card_and_date(filter_valid_scores(scores))
        .groupBy(*groups, "tx_date", "card_id")
        .agg(
            F.max("score").alias("max_score"), F.bool_or("is_fraud").alias("any_fraud")
        )
    )


def rank_cards(
    cards: DataFrame, k: int, groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Keep each day's `k` cards with the highest `max_score`, and add `card_rank`."""
    return top_k(
        cards, [*groups, "tx_date"], [F.desc("max_score"), "card_id"], k, "card_rank"
    )


@takes_column_names
def daily_top_cards(
    scores: DataFrame, k: int = DAILY_CAPACITY, groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Each day's `k` most suspicious cards."""
    return rank_cards(card_days(scores, groups), k, groups).select(
        *groups, "tx_date", "card_rank", "card_id", "max_score", "any_fraud"
    )


@takes_column_names
def card_precision_daily(
    scores: DataFrame, k: int = DAILY_CAPACITY, groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Per day, taken alone: cards, defrauded cards, and `n_hits` of those among the top `k`."""
    day = [*groups, "tx_date"]
    cards = materialize(card_days(scores, groups))
    sizes = cards.groupBy(*day).agg(
        F.count("*").alias("n_cards"), F.count_if("any_fraud").alias("n_fraud_cards")
    )
    hits = (
        rank_cards(cards, k, groups)
        .groupBy(*day)
        .agg(F.count_if("any_fraud").alias("n_hits"))
    )
    return sizes.join(hits, day).withColumn("card_precision", F.col("n_hits") / k)


@takes_column_names
def card_precision_at_k(
    scores: DataFrame, k: int = DAILY_CAPACITY, groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Per day, when a caught card is blocked and leaves the queue for good.

    `n_fraud_cards` counts the day's defrauded cards that were still there to be caught, and
    `mean_precision` repeats the group's mean over its days.
    """
    cards = materialize(card_days(scores, groups))
    caught = Lookup.computed(
        find_detected_cards(cards, [k], groups).drop("k"), [*groups, "card_id"]
    )
    still_open = F.col("caught_on").isNull() | (F.col("caught_on") >= F.col("tx_date"))
    all_days = Window.partitionBy(*groups)
    mean = F.sum("n_caught").over(all_days) / (k * F.count("*").over(all_days))
    return (
        caught.join(cards)
        .groupBy(*groups, "tx_date")
        .agg(
            F.count_if(F.col("any_fraud") & still_open).alias("n_fraud_cards"),
            F.count_if(F.col("caught_on") == F.col("tx_date")).alias("n_caught"),
        )
        .withColumns({"card_precision": F.col("n_caught") / k, "mean_precision": mean})
    )


@takes_column_names
def card_precision_by_capacity(
    scores: DataFrame, capacities: Sequence[int], groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Per group and capacity `k`: days, caught and defrauded cards, and mean daily precision."""
    cards = materialize(card_days(scores, groups))
    sizes = (
        cards.groupBy(*groups)
        .agg(
            F.count_distinct("tx_date").alias("n_days"),
            F.count_distinct(F.when(F.col("any_fraud"), F.col("card_id"))).alias(
                "n_fraud_cards"
            ),
        )
        .withColumn("k", _explode_capacities(capacities))
    )
    catches = (
        find_detected_cards(cards, capacities, groups).groupBy(*groups, "k").count()
    )
    n_caught = F.coalesce("count", F.lit(0))
    return sizes.join(catches, [*groups, "k"], "left").select(
        *groups,
        "k",
        "n_days",
        n_caught.alias("n_caught"),
        "n_fraud_cards",
        (n_caught / (F.col("k") * F.col("n_days"))).alias("mean_precision"),
    )


def find_detected_cards(
    cards: DataFrame, capacities: Sequence[int], groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """From `card_days`: per group and capacity `k`, each caught `card_id` and its `caught_on` day.

    A day depends on all catches before it. But at most k cards are caught a day, so on the j-th day
    of a block only the top j * k cards can matter, and those are found in parallel. What is then
    played through in order has a size fixed by k, however many cards there are.
    """
    dates = sorted(row.tx_date for row in cards.select("tx_date").distinct().collect())
    caught = _simulate_block(
        _select_candidates(cards, dates[:_DAYS_PER_BLOCK], capacities, groups), groups
    )
    for start in range(_DAYS_PER_BLOCK, len(dates), _DAYS_PER_BLOCK):
        blocked = Lookup.computed(caught, [*groups, "k", "card_id"])
        block = dates[start : start + _DAYS_PER_BLOCK]
        candidates = _select_candidates(cards, block, capacities, groups, blocked)
        caught = blocked.table.unionByName(_simulate_block(candidates, groups))
    return caught


def _explode_capacities(capacities: Sequence[int]) -> Column:
    if not capacities or min(capacities) < 1:
        raise ValueError("give at least one capacity, each of one card or more")
    return F.explode(F.lit(sorted(set(capacities))))


def _select_candidates(
    cards: DataFrame,
    dates: list[datetime.date],
    capacities: Sequence[int],
    groups: Sequence[str],
    blocked: Lookup | None = None,
) -> DataFrame:
    """Per capacity `k`, the ranked cards that can reach the top k on one of the dates."""
    day_no = F.array_position(F.lit(dates).cast("array<date>"), F.col("tx_date"))
    in_block = cards.filter(F.col("tx_date").isin(dates))
    depth = max(capacities) * max(len(dates), 1)
    if blocked is None:
        ranked = rank_cards(in_block, depth, groups).withColumn(
            "k", _explode_capacities(capacities)
        )
    else:
        still_open = blocked.join(
            in_block.withColumn("k", _explode_capacities(capacities)), "left_anti"
        )
        ranked = rank_cards(still_open, depth, [*groups, "k"])
    return ranked.filter(F.col("card_rank") <= F.col("k") * day_no)


def _simulate_block(candidates: DataFrame, groups: Sequence[str]) -> DataFrame:
    def check_day(caught: Column, day: Column) -> Column:
        checked = F.slice(F.array_except(day.queue, caught["card_id"]), 1, F.col("k"))
        catches = F.transform(
            F.array_intersect(checked, day.defrauded),
            lambda card: F.struct(
                card.alias("card_id"), day.tx_date.alias("caught_on")
            ),
        )
        return F.concat(caught, catches)

    nobody = F.array().cast("array<struct<card_id: bigint, caught_on: date>>")
    card = F.col("card_id").cast("long").alias("card_id")
    return (
        candidates.groupBy(*groups, "k", "tx_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("card_rank", card)))["card_id"].alias(
                "queue"
            ),
            F.collect_list(F.when(F.col("any_fraud"), card)).alias("defrauded"),
        )
        .groupBy(*groups, "k")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("tx_date", "queue", "defrauded"))
            ).alias("days")
        )
        .select(*groups, "k", F.inline(F.aggregate("days", nobody, check_day)))
    )
