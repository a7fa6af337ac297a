"""Helpers for comparing results and building small test tables."""

from __future__ import annotations

import json
import math
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearbook.schemas import Table

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-11


def create_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: Table | str, rows) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_table(data_dir: Path, table: Table, rows, part: str | None = None) -> None:
    """Write rows as a Parquet table in ``data_dir``, or as a part file if ``part`` is given."""
    path = data_dir / f"{table.name}.parquet"
    path = path / f"{part}.parquet" if part else path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table.schema, rows), path)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def mask_new_ids(facts: pa.Table, max_existing_id: int) -> pa.Table:
    """Assert that IDs are non-null and unique, then set those above ``max_existing_id`` to null."""
    ids = facts["measurement_id"].to_pylist()
    assert None not in ids and len(set(ids)) == len(ids)
    masked_ids = pa.array(
        [value if value <= max_existing_id else None for value in ids], pa.int64()
    )
    return facts.set_column(0, "measurement_id", masked_ids)


def with_canonical_json(table: pa.Table, column_name: str) -> pa.Table:
    """Canonicalize a JSON column so that comparisons ignore formatting and key order."""
    values = (
        json.loads(text, parse_float=Fraction)
        for text in table[column_name].to_pylist()
    )
    texts = [json.dumps(value, sort_keys=True, default=repr) for value in values]
    return table.set_column(
        table.schema.names.index(column_name), column_name, pa.array(texts, pa.string())
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [(1, 0) if math.isnan(value) else (0, value) for value in floats]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        is_close = math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
        return is_close or (math.isnan(left) and math.isnan(right))
    return left == right
