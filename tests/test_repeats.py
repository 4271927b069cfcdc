from riskloom.operators.repeats import deduplicate_by_key
from riskloom.plans.features import FeatureStore
from riskloom.runtime import MAX_BROADCAST_BYTES
from tests.support import (
    computed_plans,
    day,
    settings,
    get_shuffled_columns,
    transactions,
)


def test_deduplicates_all_keys_including_null(spark, any_size):
    df = spark.range(1020).selectExpr("nullif(id % 1000, 3) AS key")
    deduplicated_rows = deduplicate_by_key(
        df, "key", lambda candidates_df: candidates_df.distinct()
    ).collect()
    assert len(deduplicated_rows) == len(set(deduplicated_rows)) == 1000


def test_unique_keys_bypass_duplicate_resolution(spark):
    df = spark.range(1020).selectExpr("id % 1000 AS key")
    assert (
        deduplicate_by_key(
            df, "key", lambda candidates_df: candidates_df.limit(0)
        ).count()
        == 980
    )


def test_incremental_load_shuffles_full_rows_once(spark, tmp_path):
    records = [{"card_id": n % 20, "tx_date": day(n), "amount": 1.0} for n in range(60)]
    df = transactions(spark, records)
    store = FeatureStore(spark, str(tmp_path))
    store.add("first", df.filter("tx_id < 30"))
    broadcast_conf = {
        MAX_BROADCAST_BYTES: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf), computed_plans() as plans:
        store.add("second", df.filter("tx_id >= 30"))
    assert sum("amount" in columns for columns in get_shuffled_columns(plans)) == 1
    counts = dict(store.read().select("tx_id", "card_count_28d").collect())
    assert counts == {n: 1 if n < 20 else 2 for n in range(60)}
