"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()

# Names that collide with the operators' intermediate and output columns.
_CONFLICTING_COLUMNS = """
    anchor before content count digest dropped_id features fingerprint firsts ids kept lane length
    locator matches precedence range result row score shard shared slot spans start trusted value
    verdict weight x0
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences from short, frequent words and longer, rare ones."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice((" ",) * 12 + (", ", ". ", ".\n")) for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, generate_text(4, 90)),
    (4, generate_text(4, 90)),
    (5, generate_text(4, 90)),
    (6, "a " + generate_text(6, 70)),
    (6, "z " + generate_text(7, 70)),
    (None, generate_text(4, 90)),
    (-(2**63), "nul \0, no-break space, wide　space and 😀"),
    (2**63 - 1, generate_text(8, 60_000) + " " + generate_text(4, 90)),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(Path(data_dir) / f"{table}.parquet", columns=list(columns))
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")
