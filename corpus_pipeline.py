"""Transform a raw corpus into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns, regardless of their names. Null text is treated as
empty, long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import recipe
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.importance_resampling import filter_resampled
from riskloom.llm.ngram_model import NgramModel
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tables import read_documents, read_quality_labels
from riskloom.runtime import build_session, new_scratch_folder
from riskloom.sources.tables import read_parquet


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by importance resampling. Duplicate rows are kept or dropped together."""
    return filter_resampled(
        docs, NgramModel.fit(docs, read_quality_labels(spark, data_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample rows to match each source's weight. Rows without words are dropped."""
    return recipe.MIXER.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the training sequence segments."""
    return recipe.pack_training_sequences(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_similar),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing to the shared scratch directory."""
    return run_pipeline(spark, data_dir, new_scratch_folder(spark))


def run_pipeline(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each stage as a new Parquet table under `output_dir`, and read it back for the next."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = read_parquet(spark, f"{output_dir}/{name}", result.schema)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for a table per stage")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
