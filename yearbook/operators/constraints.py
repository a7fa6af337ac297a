"""Database-style integrity constraints, implemented as queries that find violations."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.text import trim_excess_spaces, exceeds_length, rtrimmed_length
from yearbook.operators.cleaning import drop_null_keys
from yearbook.operators.merge import union_all
from yearbook.schemas import DIMENSIONS, STAGING, Star, Table


class ConstraintViolationError(Exception):
    """Raised when a batch violates table constraints. Retrying the same batch will fail again."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{rule} ({count:,} rows)" for rule, count in violations.items())
        )
        self.violations = dict(violations)


def trim_to_length_limits(df: DataFrame, table: Table) -> DataFrame:
    """Trim trailing spaces that exceed the table's column length limits."""
    limits = table.max_lengths.items()
    return df.withColumns(
        {name: trim_excess_spaces(F.col(name), limit) for name, limit in limits}
    )


def is_overlong(table: Table) -> Column:
    """Return a predicate matching rows where any string exceeds its column's length limit."""
    limits = table.max_lengths.items()
    return reduce(
        operator.or_, (exceeds_length(F.col(name), limit) for name, limit in limits)
    )


def build_row_rules(table: Table) -> dict[str, Column]:
    """Map each row-level rule name to a predicate matching the rows that violate it."""
    rules = {
        f"{table.name}.{name} is null": F.col(name).isNull() for name in table.required
    }
    for name, limit in table.max_lengths.items():
        rules[f"{table.name}.{name} is longer than {limit}"] = exceeds_length(
            F.col(name), limit
        )
    return rules


def violates_row_rule(table: Table) -> Column:
    return reduce(operator.or_, build_row_rules(table).values())


def count_row_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the ``row_count`` of violations for each not-null or length ``rule``."""
    return _count_by_rule(df, build_row_rules(table), F.lit(1))


def count_length_violations(df: DataFrame, table: Table) -> DataFrame:
    """Like ``count_row_violations``, but check only lengths and include trailing spaces."""
    limits = table.max_lengths.items()
    rules = {
        f"{table.name}.{name} is longer than {n}": F.length(name) > n
        for name, n in limits
    }
    return _count_by_rule(df, rules, F.lit(1))


def _count_by_rule(
    df: DataFrame, rules: Mapping[str, Column], weight: Column
) -> DataFrame:
    counts = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(is_violated, weight)), F.lit(0)).alias("row_count"),
        )
        for rule, is_violated in rules.items()
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def count_key_violations(star: Star, tables: Sequence[Table]) -> DataFrame:
    """Return the ``row_count`` of violations for each unique and foreign key ``rule`` of ``tables``."""
    return union_all(_count_table_key_violations(star, table) for table in tables)


def _count_table_key_violations(star: Star, table: Table) -> DataFrame:
    """Count key violations in a single scan, joining only distinct key values to parent tables."""
    grouping_sets = [*table.unique, *((parent.key,) for parent in table.parents)]
    columns = list(dict.fromkeys(chain(*grouping_sets)))

    def is_grouped_by(*keys: str) -> Column:
        excluded_bits = (
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        return F.col("_set") == sum(excluded_bits)

    row_count = F.col("_rows")
    groups = star[table].groupingSets(grouping_sets, *columns)
    counts = groups.agg(F.grouping_id().alias("_set"), F.count("*").alias("_rows"))
    rules = {
        f"{table.name}({', '.join(keys)}) repeats": is_grouped_by(*keys)
        for keys in table.unique
    }
    counts = counts.filter((row_count > 1) | ~reduce(operator.or_, rules.values()))
    for parent in table.parents:
        parent_keys = star[parent].select(parent.key, F.lit(True).alias(parent.name))
        counts = counts.join(parent_keys, parent.key, "left")
        is_orphan = F.isnotnull(parent.key) & F.isnull(parent.name)
        rules[_foreign_key_rule_name(table, parent)] = (
            is_grouped_by(parent.key) & is_orphan
        )
    return _count_by_rule(counts, rules, row_count)


def count_orphan_violations(
    df: DataFrame, table: Table, parent: Table, deleted_keys: DataFrame
) -> DataFrame:
    """Return the foreign key ``rule`` and the ``row_count`` referencing the parent's ``deleted_keys``."""
    orphan_counts = (
        df.groupBy(parent.key).count().join(deleted_keys, parent.key, "left_semi")
    )
    return _count_by_rule(
        orphan_counts,
        {_foreign_key_rule_name(table, parent): F.lit(True)},
        F.col("count"),
    )


def _foreign_key_rule_name(table: Table, parent: Table) -> str:
    return f"{table.name}.{parent.key} is not in {parent.name}"


def count_star_violations(star: Star) -> DataFrame:
    """Return the ``row_count`` of violations for every ``rule`` in the star schema."""
    row_violations = (count_row_violations(df, table) for table, df in star.items())
    return union_all([*row_violations, count_key_violations(star, list(star))])


def enforce(violations: DataFrame) -> None:
    """Raise ``ConstraintViolationError`` if any rule is violated. Expects one row per rule."""
    violated_rules = {rule: count for rule, count in violations.collect() if count}
    if violated_rules:
        raise ConstraintViolationError(violated_rules)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return duplicate keys with their row count and value statistics, ignoring keys with nulls."""
    key_stats = (
        drop_null_keys(df, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(value_column).alias("distinct_values"),
            F.min(value_column).alias("min_value"),
            F.max(value_column).alias("max_value"),
        )
    )
    return key_stats.filter(F.col("row_count") > 1)


def find_missing_keys(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` missing from the parent, with their ``row_count``.

    Rows are aggregated before the join to avoid shuffling every row of a hot key.
    """
    key_counts = (
        drop_null_keys(df, key).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent, key, "left_anti")


def find_missing_dimension_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Return one row per ``dimension`` and ``missing_key`` referenced by the facts."""
    return union_all(
        find_missing_keys(facts, star[dimension], dimension.key).select(
            F.lit(name).alias("dimension"),
            F.col(dimension.key).cast("string").alias("missing_key"),
            "row_count",
        )
        for name, dimension in DIMENSIONS.items()
    )


def count_nulls(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return ``null_rows`` and ``total_rows`` for each group and column that contains nulls."""
    per_column = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in columns
    )
    counts = df.groupBy(*by).agg(
        F.array(*per_column).alias("nulls"), F.count("*").alias("total_rows")
    )
    return counts.select(*by, F.inline("nulls"), "total_rows").filter(
        F.col("null_rows") > 0
    )


def find_overlong_values(df: DataFrame, table: Table, by: Sequence[str]) -> DataFrame:
    """Return one row per group, column and distinct value that exceeds the column's length limit."""
    per_column = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(exceeds_length(F.col(name), limit), F.col(name)).alias("bad_value"),
        )
        for name, limit in table.max_lengths.items()
    )
    values = df.filter(is_overlong(table)).select(*by, F.inline(F.array(*per_column)))
    length = rtrimmed_length(F.col("bad_value")).alias("value_length")
    return (
        drop_null_keys(values, "bad_value")
        .groupBy(*by, "column_name", "bad_value", length)
        .agg(F.count("*").alias("record_count"))
    )


def validate_batches(df: DataFrame, batch_column: str) -> DataFrame:
    """Report whether the warehouse would accept each batch of cleaned rows, with violation counts.

    Overlong strings fail a batch at staging, and a country code with no name fails it at load.
    """
    per_code = (
        trim_to_length_limits(df, STAGING)
        .groupBy(batch_column, "country_iso3")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_overlong(STAGING)).alias("overlong"),
            F.count("country_name").alias("named"),
        )
    )
    is_missing_name = F.col("country_iso3").isNotNull() & (F.col("named") == 0)
    batch_stats = per_code.groupBy(batch_column).agg(
        F.sum("rows").alias("row_count"),
        F.sum("overlong").alias("overlong_rows"),
        F.count_if(is_missing_name).alias("nameless_codes"),
    )
    return batch_stats.withColumn(
        "accepted", F.col("overlong_rows") + F.col("nameless_codes") == 0
    )
