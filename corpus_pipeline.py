"""Corpus pipeline: quality filtering, document and substring deduplication, source mixing and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve the input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.llm.documents import unique_column_name
from gatehold.llm.jaccard import drop_near_duplicates
from gatehold.llm.mixing import mix_sources
from gatehold.llm.packing import pack_documents
from gatehold.llm.quality_classifier import score_quality
from gatehold.llm.queries import (
    PACKING_TOKENIZER,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    quality_model,
)
from gatehold.llm.repeats import without_repeats
from gatehold.llm.tables import read_table, stage
from gatehold.session import build_session

# Minimum length of a duplicate passage, roughly 50 short words.
MIN_PASSAGE_BYTES = 250


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including all with no words. Duplicate rows score the same."""
    score_col = unique_column_name(docs, "_score")
    scored_df = score_quality(docs, quality_model(spark, docs, sf_dir), score_col)
    return scored_df.filter(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and recompute ``n_chars``. Documents left empty are dropped."""
    return without_repeats(docs, MIN_PASSAGE_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two identical rows per document."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its segments with their ids and positions in 1,024-token sequences."""
    return pack_documents(docs, PACKING_TOKENIZER)


STAGES = [
    ("quality_classifier", keep_quality),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    for name, stage_fn in intermediate_stages:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return final_stage_fn(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents.parquet and labels.parquet"
    )
    parser.add_argument("table", help="Parquet table of pieces to write")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.table)


if __name__ == "__main__":
    main()
