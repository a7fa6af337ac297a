"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last is a filter that returns the
retained rows with all columns and the full text intact.

Every stage treats null text as empty, drops rows with a null ID, and deduplicates by ID, keeping
the row with the lexicographically greatest text. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import (
    corpus,
    decontamination,
    exact_dedup,
    packing,
    quality,
    queries,
    simhash,
)
from yearbook.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents using a quality classifier trained on the trusted documents."""
    docs = corpus.deduplicate_by_id(docs)
    model, _ = quality.score_quality(docs, queries.read_trusted_ids(spark, data_dir))
    return model.keep(docs, queries.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest ID."""
    docs = corpus.deduplicate_by_id(docs)
    return corpus.exclude_documents(
        docs, exact_dedup.find_duplicate_groups(docs).filter(~F.col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest ID in each cluster."""
    docs = corpus.deduplicate_by_id(docs)
    clusters = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return corpus.exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    benchmark_df = corpus.read_table(spark, data_dir, "benchmark")
    return decontamination.decontaminate(corpus.deduplicate_by_id(docs), benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each segment with its IDs and checksum."""
    segments = packing.pack_documents(
        docs, queries.tokenizer_file(), queries.SEQUENCE_LENGTH
    )
    return queries.with_checksums(segments)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materialising each stage's output as Parquet."""
    df = corpus.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        df = corpus.stored(stage(spark, df, data_dir), name)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
