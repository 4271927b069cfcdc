from riskloom.operators.delayed_risk import add_delayed_risk
from riskloom.operators.time_splits import Periods
from riskloom.plans.matrix import build_training_matrices, build_training_matrix
from riskloom.runtime import MAX_BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    computed_plans,
    day,
    generate_dirty_records,
    settings,
    get_shuffled_columns,
    transactions,
)


def test_splits_share_one_shuffle_by_card_and_one_by_device(spark, tmp_path):
    df = transactions(spark, generate_dirty_records(600))
    periods_by_path = {f"{tmp_path}/{n}": Periods(day(n)) for n in (-10, 0)}
    with settings(spark, {MAX_BROADCAST_BYTES: "8000"}), computed_plans() as plans:
        matrices = build_training_matrices(df, periods_by_path)
    assert sum("cashback" in columns for columns in get_shuffled_columns(plans)) == 2
    for output_path, periods in periods_by_path.items():
        expected = build_training_matrix(df, f"{output_path}-alone", periods)
        assert_same_rows(matrices[output_path].rows.collect(), expected.rows.collect())


def test_delayed_risk_with_attributes_matches_separate_left_join(spark, any_size):
    df = transactions(spark, generate_dirty_records(300))
    attributes = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('d3', 2), ('new', 3) t(device, kind)"
    )
    actual_df = add_delayed_risk(df, attributes=attributes)
    expected_df = add_delayed_risk(df).join(attributes, "device", "left")
    assert_same_rows(
        actual_df.collect(), expected_df.select(*actual_df.columns).collect()
    )
