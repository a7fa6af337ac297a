"""Queries that run each corpus operator on a full table in a data folder with production settings.

Texts and token ids are reported as digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import (
    corpus,
    decontamination,
    exact_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    url_filter,
)
from yearbook.llm.url_filter import ALLOW, BLOCK, UrlRule
from yearbook.sources.folder import Folder

SHARDS = 40
MIN_QUALITY = 0.7
SEQUENCE_LENGTH = 1024
TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# A host whose name contains any of these words becomes a blocked seed.
SPAM_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical id and size of its exact-duplicate group."""
    # A streaming file source needs a directory or a glob. Using a glob also matches a single file.
    source = Folder(spark, data_dir) / "{documents.parquet}"
    groups = exact_dedup.find_duplicate_groups_in_files(spark, source.uri)
    return groups.withColumnRenamed("digest", "text_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, closest item and edit distance."""
    benchmark = corpus.read_table(spark, data_dir, "benchmark")
    match_count = F.size("matches")
    closest_match = F.get("matches", 0)
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        (match_count > 0).alias("contaminated"),
        match_count.alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["distance"].alias("distance"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise the result per document."""
    return suffix_dedup.remove_repeated_bytes(
        _read_documents(spark, data_dir), window=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    size = F.length(corpus.utf8_text()).cast("long") + 16
    checksum = F.crc32(corpus.utf8_text())
    metadata = _read_documents(spark, data_dir).select(
        "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    metadata = corpus.deduplicate_by_id(corpus.stored(metadata, "document-metadata"))
    assignments = sharding.assign_shards(metadata, ["lang", "source", "size"], SHARDS)
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = metadata.join(assignments, "doc_id")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and summarise the result per document."""
    return substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), window=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of regex-matched spans, and all spans."""

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != "novel")
    return secret_scan.find_secrets(
        _read_documents(spark, data_dir), whole_assignments=True
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("novel"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the deciding rule or host scores."""
    pages = corpus.read_table(spark, data_dir, "pages")
    seeds = url_filter.select_seed_hosts(pages, URL_RULES, SPAM_WORDS)
    return url_filter.classify_urls(pages, URL_RULES, seeds)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and whether its label was held out."""
    _, scores = quality.score_quality(
        _read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = packing.pack_documents(
        _read_documents(spark, data_dir), tokenizer_file(), SEQUENCE_LENGTH
    )
    return with_checksums(chunks).drop("ids")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled high quality, excluding the 25% evaluation holdout."""
    labels = corpus.read_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks so that readers can verify the token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return chunks.select("doc_id", "start", "length", checksum, *position_cols, "ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _total_span_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
