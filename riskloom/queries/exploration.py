"""Exploratory reports on the labelled transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import distributions, profiling
from riskloom.plans import exploration
from riskloom.queries.sampling import TEMPORAL_SPLIT_SQL
from riskloom.runtime import new_scratch_folder
from riskloom.schemas import CARD_TRANSACTIONS
from riskloom.sources.tables import read_table


def _union_per_column(columns, sql_template: str) -> str:
    """Build a UNION ALL of one SELECT per column, replacing `$c` with the column name."""
    return " UNION ALL ".join(
        f"({sql_template.replace('$c', column)})" for column in columns
    )


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration reports and return each column's type and non-null count."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return exploration.profile_transactions(transactions, new_scratch_folder(spark))


COLUMN_OVERVIEW_SQL = _union_per_column(
    CARD_TRANSACTIONS.names,
    """SELECT '$c' AS column_name,
           replace(replace(lower(typeof(min($c))), 'varchar', 'string'), 'integer', 'int')
               AS data_type,
           count(*) AS n_rows, count($c) AS n_filled
       FROM card_transactions""",
)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that contain nulls by null count."""
    overview = profiling.column_overview(
        read_table(spark, data_dir, "card_transactions")
    )
    return profiling.missing_report(overview)


MISSING_REPORT_SQL = f"""
SELECT column_name, n_rows - n_filled AS n_missing, 100 * n_missing / n_rows AS missing_percent,
    row_number() OVER (ORDER BY n_filled, column_name)::INT AS missing_rank
FROM ({COLUMN_OVERVIEW_SQL}) WHERE n_filled < n_rows
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution overall and for the train and test splits."""
    return profiling.class_balance(read_table(spark, data_dir, "card_transactions"))


CLASS_BALANCE_SQL = f"""
SELECT split_name, is_fraud, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS row_share
FROM (SELECT split_name, is_fraud FROM ({TEMPORAL_SPLIT_SQL})
      UNION ALL SELECT 'all', is_fraud FROM card_transactions WHERE is_fraud IS NOT NULL)
GROUP BY split_name, is_fraud
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return distributions.numeric_summary(
        read_table(spark, data_dir, "card_transactions")
    )


_QUARTILES = """quantile_cont($c::DOUBLE, 0.25) AS q25, quantile_cont($c::DOUBLE, 0.5) AS q50,
    quantile_cont($c::DOUBLE, 0.75) AS q75"""

NUMERIC_SUMMARY_SQL = _union_per_column(
    distributions.SUMMARY_COLUMNS,
    f"""SELECT '$c' AS column_name, count($c) AS n_values, avg($c) AS mean_value,
            stddev_samp($c) AS std_value, min($c)::DOUBLE AS min_value, {_QUARTILES},
            max($c)::DOUBLE AS max_value
        FROM card_transactions""",
)


def numeric_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every numeric column in a single pass."""
    return distributions.approximate_quartiles(
        read_table(spark, data_dir, "card_transactions")
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket amount, discount, cashback and credit line into 100 equal-width bins each."""
    return distributions.histogram(read_table(spark, data_dir, "card_transactions"))


HISTOGRAM_SQL = _union_per_column(
    distributions.MONEY_COLUMNS,
    """WITH cells AS (SELECT $c::DOUBLE AS x FROM card_transactions WHERE $c IS NOT NULL),
       limits AS (
           SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + if(min(x) = max(x), 0.5, 0) AS hi, (hi - lo) / 100 AS width, count(*) AS n
           FROM cells HAVING count(*) > 0)
       SELECT '$c' AS column_name, bin::INT AS bin_no, lo + bin * width AS bin_low,
           lo + bin * width + width AS bin_high, count(x) AS n_values,
           count(x) / (width * n) AS density
       FROM (SELECT *, unnest(range(100)) AS bin FROM limits)
       LEFT JOIN cells ON bin = least(floor(100 * (x - lo) / (hi - lo)), 99)
       GROUP BY bin, lo, width, n""",
)


def density_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate of transaction amounts at 200 points."""
    return distributions.density_estimate(
        read_table(spark, data_dir, "card_transactions")
    )


DENSITY_ESTIMATE_SQL = """
WITH grid AS (
    SELECT stddev_samp(amount) * pow(count(amount), -0.2) AS h,
        min(amount) - 3 * h AS lo, max(amount) + 3 * h AS hi, unnest(range(200)) AS point_no
    FROM card_transactions HAVING min(amount) < max(amount)),
estimates AS (
    SELECT point_no, x, (
        SELECT avg(exp(-pow((x - amount) / h, 2) / 2)) FROM card_transactions
    ) / (h * sqrt(2 * pi())) AS y
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM grid))
SELECT point_no::INT AS point_no, x AS grid_amount, if(y < 1e-15, 0, y) AS density FROM estimates
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the four monetary columns by label."""
    return distributions.box_stats(read_table(spark, data_dir, "card_transactions"))


BOX_STATS_SQL = _union_per_column(
    distributions.MONEY_COLUMNS,
    f"""SELECT '$c' AS column_name, is_fraud, count(*) AS n_values, q25, q50, q75,
            least(q25, min($c) FILTER ($c >= q25 - 1.5 * (q75 - q25))) AS whisker_low,
            greatest(q75, max($c) FILTER ($c <= q75 + 1.5 * (q75 - q25))) AS whisker_high,
            count(*) FILTER ($c < q25 - 1.5 * (q75 - q25) OR $c > q75 + 1.5 * (q75 - q25))
                AS n_outliers
        FROM card_transactions
        JOIN (SELECT is_fraud, {_QUARTILES} FROM card_transactions GROUP BY 1) USING (is_fraud)
        WHERE $c IS NOT NULL GROUP BY is_fraud, q25, q50, q75""",
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the numeric columns, membership flag and label."""
    return distributions.correlation_matrix(
        read_table(spark, data_dir, "card_transactions")
    )


_CORRELATED_CELLS = _union_per_column(
    distributions.CORRELATION_COLUMNS,
    """SELECT tx_id, '$c' AS name, $c::DOUBLE AS x FROM card_transactions
       UNION ALL SELECT 0, '$c', NULL""",
)

CORRELATION_MATRIX_SQL = f"""
WITH cells AS ({_CORRELATED_CELLS})
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (tx_id) GROUP BY a.name, b.name
"""


def category_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by label for each merchant category, city, card type, status and membership."""
    return profiling.category_by_label(read_table(spark, data_dir, "card_transactions"))


CATEGORY_BY_LABEL_SQL = _union_per_column(
    profiling.PROFILED_CATEGORIES,
    """SELECT '$c' AS column_name, $c::VARCHAR AS category, is_fraud, count(*) AS n_rows
       FROM card_transactions WHERE $c IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL""",
)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour of day and label."""
    return profiling.volume_by(
        read_table(spark, data_dir, "card_transactions"), "tx_hour"
    )


HOURLY_VOLUME_SQL = """
SELECT tx_hour, is_fraud, count(DISTINCT tx_id) AS n_tx FROM card_transactions
WHERE tx_hour IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by date and label."""
    return profiling.volume_by(
        read_table(spark, data_dir, "card_transactions"), "tx_date"
    )


DAILY_VOLUME_SQL = """
SELECT tx_date, is_fraud, count(DISTINCT tx_id) AS n_tx FROM card_transactions
WHERE tx_date IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL
"""


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions, frauds and distinct defrauded cards per day."""
    return profiling.daily_stats(read_table(spark, data_dir, "card_transactions"))


DAILY_STATS_SQL = """
SELECT tx_date, count(card_id) AS n_tx, count(*) FILTER (is_fraud) AS n_frauds,
    count(DISTINCT card_id) FILTER (is_fraud) AS n_fraud_cards,
    (tx_date - DATE '2020-01-02')::INT AS day_offset
FROM card_transactions WHERE tx_date IS NOT NULL GROUP BY tx_date
"""


def period_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction and fraud counts across the training, delay and test periods."""
    return profiling.period_timeline(read_table(spark, data_dir, "card_transactions"))


PERIOD_TIMELINE_SQL = f"""
SELECT tx_date,
    CASE WHEN day_offset BETWEEN 0 AND 18 THEN 'train'
         WHEN day_offset BETWEEN 19 AND 23 THEN 'delay'
         WHEN day_offset BETWEEN 24 AND 28 THEN 'test' ELSE 'outside' END AS period_name,
    day_offset, n_tx, n_frauds, n_fraud_cards
FROM ({DAILY_STATS_SQL})
"""


def daily_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of active and defrauded cards, and cumulative compromised cards."""
    return profiling.approximate_daily_cards(
        read_table(spark, data_dir, "card_transactions")
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions in source order and the last five by date."""
    return profiling.preview(read_table(spark, data_dir, "card_transactions"))


PREVIEW_SQL = """
SELECT 'head' AS table_end, row_number() OVER (ORDER BY tx_id)::INT AS row_no, *
FROM (SELECT * FROM card_transactions ORDER BY tx_id LIMIT 5)
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY tx_date, tx_id)::INT, *
FROM (SELECT * FROM card_transactions WHERE tx_date IS NOT NULL
      ORDER BY tx_date DESC, tx_id DESC LIMIT 5)
"""
