from riskloom.operators.bundles import PLAIN_CATEGORIES, with_dictionary_encoding
from riskloom.plans.matrix import build_training_matrix
from tests.support import (
    assert_same_rows,
    computed_plans,
    generate_dirty_records,
    get_shuffled_columns,
    transactions,
)


def test_dictionary_encoding_round_trips_columns(spark, any_size):
    df = transactions(spark, 2 * generate_dirty_records(200))
    result = with_dictionary_encoding(
        df, PLAIN_CATEGORIES, lambda encoded_df: encoded_df.repartition("card_id")
    )
    assert result.dtypes == df.dtypes
    assert_same_rows(result.collect(), df.collect())


def test_training_matrix_shuffle_excludes_plain_categories_and_derived_columns(
    spark, tmp_path
):
    with computed_plans() as plans:
        build_training_matrix(
            transactions(spark, generate_dirty_records(200)), str(tmp_path)
        )
    (shuffled_columns,) = (
        columns for columns in get_shuffled_columns(plans) if "cashback" in columns
    )
    assert not shuffled_columns & {*PLAIN_CATEGORIES, "_day", "_count", "_sum"}
