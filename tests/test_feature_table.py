from riskloom.plans.features import build_feature_table
from tests.support import (
    computed_plans,
    generate_dirty_records,
    get_shuffled_columns,
    transactions,
)


def test_feature_table_avoids_shuffling_categoricals_and_uses_zstd(spark, tmp_path):
    with computed_plans() as plans:
        build_feature_table(
            transactions(spark, generate_dirty_records(200)), str(tmp_path)
        )
    (shuffled_columns,) = (
        columns for columns in get_shuffled_columns(plans) if "cashback" in columns
    )
    assert not shuffled_columns & {
        "gender",
        "merchant",
        "city",
        "card_type",
        "status",
        "is_fraud",
    }
    assert list(tmp_path.glob("features/*.zstd.parquet"))
