"""Check physical plans for column pruning, predicate pushdown, joins and shuffles."""

import re

import pytest

from riskloom.queries import encoding, exploration, features, sampling, scoring
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda query: get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (exploration.hourly_volume, {"tx_hour", "is_fraud"}, 1),
        (features.days_since_previous, {"tx_id", "card_id", "tx_date"}, 1),
        (features.rolling_spend, {"tx_id", "card_id", "tx_date", "amount"}, 1),
        (features.delayed_risk, {"tx_id", "card_id", "tx_date", "device"}, 0),
    ],
)
def test_column_pruning_and_shuffle_count(plan, query, columns, shuffles):
    plan_text = plan(query)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert plan_text.count("Exchange hashpartitioning") == shuffles


def test_temporal_split_pushes_down_date_filters(plan):
    train_filters, test_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", plan(sampling.temporal_split)
    )
    assert "LessThanOrEqual(tx_date,2020-01-20)" in train_filters
    assert "GreaterThanOrEqual(tx_date,2020-01-26)" in test_filters


def test_target_encoding_joins_only_for_device_column(plan):
    assert plan(encoding.target_encode_apply).count("Join") == 1


def test_scoring_features_use_one_shuffle_and_no_python_udfs(plan):
    plan_text = plan(scoring.scoring_features)
    assert plan_text.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Pandas|Arrow", plan_text)
