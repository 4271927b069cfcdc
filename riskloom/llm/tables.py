"""Readers for the corpus tables, each stored as NAME.parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages table, which includes `page_id` and `url`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `is_good` for the labelled subset of documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
