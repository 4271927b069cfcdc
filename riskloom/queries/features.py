"""Feature engineering queries for the labelled transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.card_windows import add_card_windows
from riskloom.operators.delayed_risk import add_delayed_risk
from riskloom.operators.encoding import add_ordinal_code
from riskloom.operators.row_features import add_row_features, filter_with_card_and_date
from riskloom.plans import features
from riskloom.runtime import new_scratch_folder
from riskloom.schemas import CARD_WINDOWS, DEVICE_WINDOWS, FLAGS, WINDOW_DAYS
from riskloom.sources.loads import ascending_loads
from riskloom.sources.tables import read_table

DATED_HISTORY_SQL = """
SELECT * FROM card_transactions WHERE card_id IS NOT NULL AND tx_date IS NOT NULL
"""
IN_DATE_ORDER_SQL = "(o.tx_date, o.tx_id) <= (r.tx_date, r.tx_id)"


def row_features_sql(query: str) -> str:
    """Build SQL that adds the weekday and flag columns to the result of `query`."""
    return f"""
    SELECT * REPLACE (coalesce(merchant, 'Nulo') AS merchant, coalesce(city, 'Nulo') AS city),
        (isodow(tx_date) - 1)::INT AS weekday,
        coalesce(isodow(tx_date) >= 5, false)::INT AS is_weekend,
        coalesce(tx_hour >= 18, false)::INT AS is_night,
        (r.merchant IS NULL)::INT AS merchant_missing, (r.city IS NULL)::INT AS city_missing
    FROM ({query}) r"""


def card_windows_sql(query: str, predicate: str = IN_DATE_ORDER_SQL) -> str:
    """Build SQL for the card window features, keyed by `tx_id`.

    `predicate` selects which rows `o` of the same card are eligible for the windows of row `r`.
    """
    window_aggs = ", ".join(
        f"""count(o.amount) FILTER (r.tx_date - o.tx_date < {n}) AS card_count_{n}d,
            avg(o.amount) FILTER (r.tx_date - o.tx_date < {n}) AS card_mean_{n}d"""
        for n in WINDOW_DAYS
    )
    return f"""
    SELECT r.tx_id,
        coalesce(min(r.tx_date - o.tx_date) FILTER (o.tx_id <> r.tx_id), 0)::INT AS day_gap,
        {window_aggs}
    FROM ({query}) r JOIN ({query}) o ON o.card_id = r.card_id AND {predicate} GROUP BY r.tx_id"""


def device_days_sql(query: str) -> str:
    """Build SQL for the delayed device window features, keyed by `device` and `tx_date`."""
    window_aggs = ", ".join(
        f"""count(o.is_fraud) FILTER (r.tx_date - o.tx_date <= {n + 6}) AS device_count_{n}d,
            coalesce(avg(o.is_fraud::INT) FILTER (r.tx_date - o.tx_date <= {n + 6}), 0)
                AS device_risk_{n}d"""
        for n in WINDOW_DAYS
    )
    return f"""
    SELECT r.device, r.tx_date, {window_aggs}
    FROM (SELECT DISTINCT device, tx_date FROM ({query})) r
    LEFT JOIN ({query}) o ON o.device = r.device AND o.tx_date <= r.tx_date - 7
    GROUP BY r.device, r.tx_date"""


def transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's weekday, four flags, and merchant and city with nulls filled."""
    df = add_row_features(read_table(spark, data_dir, "card_transactions"))
    return df.select("tx_id", "weekday", *FLAGS, "merchant", "city")


TRANSACTION_FLAGS_SQL = f"""
SELECT tx_id, weekday, is_weekend, is_night, merchant_missing, city_missing, merchant, city
FROM ({row_features_sql("SELECT * FROM card_transactions")})
"""


def days_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days since the previous transaction on the same card."""
    df = filter_with_card_and_date(read_table(spark, data_dir, "card_transactions"))
    return add_card_windows(df, windows=()).select(
        "tx_id", "card_id", "tx_date", "day_gap"
    )


DAYS_SINCE_PREVIOUS_SQL = f"""
SELECT tx_id, card_id, tx_date, day_gap
FROM card_transactions JOIN ({card_windows_sql(DATED_HISTORY_SQL)}) USING (tx_id)
"""


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's transaction count and mean amount over the trailing 1, 7 and 28 days."""
    df = filter_with_card_and_date(read_table(spark, data_dir, "card_transactions"))
    return add_card_windows(df).select("tx_id", "card_id", "tx_date", *CARD_WINDOWS)


ROLLING_SPEND_SQL = f"""
SELECT tx_id, card_id, tx_date, w.* EXCLUDE (tx_id, day_gap)
FROM card_transactions JOIN ({card_windows_sql(DATED_HISTORY_SQL)}) w USING (tx_id)
"""


def delayed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's volume and fraud rate over 1, 7 and 28 days, lagged by one week."""
    df = filter_with_card_and_date(read_table(spark, data_dir, "card_transactions"))
    return add_delayed_risk(df).select("tx_id", "device", "tx_date", *DEVICE_WINDOWS)


DELAYED_RISK_SQL = f"""
SELECT t.tx_id, d.* FROM ({DATED_HISTORY_SQL}) t JOIN ({device_days_sql(DATED_HISTORY_SQL)}) d
ON d.device IS NOT DISTINCT FROM t.device AND d.tx_date = t.tx_date
"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's device as a dense ordinal code and save the mapping for reuse."""
    transactions = read_table(spark, data_dir, "card_transactions")
    mapping = features.publish_codes(transactions, new_scratch_folder(spark))
    return add_ordinal_code(transactions, mapping, "device").select(
        "tx_id", "device_code"
    )


_DEVICE_CODE = (
    "if(device IS NULL, NULL, dense_rank() OVER (ORDER BY device NULLS LAST) - 1)"
)

ORDINAL_ENCODE_SQL = (
    f"SELECT tx_id, {_DEVICE_CODE} AS device_code FROM card_transactions"
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the calendar, missing-value, recency, spend and device risk features."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return features.build_feature_table(transactions, new_scratch_folder(spark))


FEATURE_TABLE_SQL = f"""
SELECT t.*, w.* EXCLUDE (tx_id), d.* EXCLUDE (tx_id, device, tx_date)
FROM (SELECT *, {_DEVICE_CODE} AS device_code FROM ({row_features_sql(DATED_HISTORY_SQL)})) t
JOIN ({card_windows_sql(DATED_HISTORY_SQL)}) w USING (tx_id)
JOIN ({DELAYED_RISK_SQL}) d USING (tx_id)
"""


def feature_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build window features incrementally from batches of history, including late-arriving rows."""
    store = features.FeatureStore(spark, new_scratch_folder(spark))
    batches = ascending_loads(read_table(spark, data_dir, "card_transactions"), "tx_id")
    for batch_index, batch in enumerate(batches):
        store.add(f"load_{batch_index}", batch)
    return store.read()


WINDOW_FEATURES_SQL = f"""
SELECT tx_id, card_id, tx_date, {", ".join(features.WINDOW_FEATURES)} FROM ({FEATURE_TABLE_SQL})
"""
