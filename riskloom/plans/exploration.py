"""Exploratory data analysis job that profiles a labelled table before modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import distributions, profiling
from riskloom.operators.time_splits import DEFAULT_PERIODS, Periods
from riskloom.runtime import materialize, run_concurrently
from riskloom.sources.tables import write_parquet, write_reports


def profile_transactions(
    transactions: DataFrame, output: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write each report to a directory named after it, and return the column `overview`.

    The twelve reports need only seven column-pruned scans, because most are derived from three
    shared count tables.
    """
    spark = transactions.sparkSession
    df = transactions

    def profile_columns() -> DataFrame:
        overview = write_parquet(profiling.column_overview(df), f"{output}/overview")
        write_parquet(profiling.missing_report(overview), f"{output}/missing_report")
        return overview

    def profile_numeric() -> None:
        counts = distributions.value_counts(df)
        reports = {
            "box_stats": lambda: distributions.box_stats(df, counts=counts),
            "numeric_summary": lambda: distributions.numeric_summary(df, counts=counts),
            "density_estimate": lambda: distributions.density_estimate(
                df, counts=counts
            ),
            "histogram": lambda: distributions.histogram(df, counts=counts),
        }
        write_reports(spark, reports, output)

    def profile_corr() -> None:
        write_parquet(
            distributions.correlation_matrix(df), f"{output}/correlation_matrix"
        )

    def profile_labels() -> None:
        daily_counts = materialize(profiling.daily_label_counts(df))
        reports = {
            "class_balance": lambda: profiling.class_balance(df, periods, daily_counts),
            "period_timeline": lambda: profiling.period_timeline(
                df, periods, daily_counts
            ),
        }
        write_reports(spark, reports, output)

    def profile_categories() -> None:
        columns = profiling.PROFILED_CATEGORIES
        counts = materialize(
            profiling.category_by_label(df, [*columns, "tx_hour", "tx_date"])
        )

        def get_volume_by(column: str) -> DataFrame:
            value = F.col("category").cast(df.schema[column].dataType).alias(column)
            column_counts = counts.filter(F.col("column_name") == column)
            return column_counts.select(
                value, "is_fraud", F.col("n_rows").alias("n_tx")
            )

        reports = {
            "category_by_label": lambda: counts.filter(
                F.col("column_name").isin(*columns)
            ),
            "hourly_volume": lambda: get_volume_by("tx_hour"),
            "daily_volume": lambda: get_volume_by("tx_date"),
        }
        write_reports(spark, reports, output)

    jobs = (
        profile_numeric,
        profile_corr,
        profile_labels,
        profile_categories,
        profile_columns,
    )
    return run_concurrently(spark, {job: job for job in jobs})[profile_columns]
