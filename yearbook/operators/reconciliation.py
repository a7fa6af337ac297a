"""Reconcile stored facts against a batch of observations or an earlier version of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.star import get_max_values
from yearbook.schemas import FACT_KEY


def compare(facts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Full outer join the stored facts with a batch and return a ``status`` for each fact key.

    The status is ``missing`` for keys only in the batch, ``unsourced`` for keys only in the facts,
    and otherwise ``equal`` or ``different``. Values are compared with null-safe equality.
    """
    expected = get_max_values(cleaned).select(
        *FACT_KEY,
        F.col("gdp_usd").alias("expected_value"),
        F.lit(True).alias("is_expected"),
    )
    stored = facts.select(
        *FACT_KEY, F.col("gdp_usd").alias("stored_value"), "measurement_id"
    )
    status = (
        F.when(F.isnull("measurement_id"), "missing")
        .when(F.isnull("is_expected"), "unsourced")
        .when(F.equal_null("expected_value", "stored_value"), "equal")
        .otherwise("different")
    )
    return expected.join(stored, list(FACT_KEY), "full").select(
        "country_key",
        "time_key",
        "indicator_key",
        status.alias("status"),
        "expected_value",
        "stored_value",
        "measurement_id",
    )


def find_differences(facts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the keys on which the stored facts and the batch differ."""
    return compare(facts, cleaned).filter(F.col("status") != "equal")


def preview_load(facts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count the facts per indicator by the effect that loading the batch would have on them."""
    status_by_effect = {
        "inserted": "missing",
        "changed": "different",
        "unchanged": "equal",
        "untouched": "unsourced",
    }
    counts = (
        F.count_if(F.col("status") == status).alias(name)
        for name, status in status_by_effect.items()
    )
    return compare(facts, cleaned).groupBy("indicator_key").agg(*counts)


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the facts ``inserted``, ``updated``, ``restamped`` or ``deleted`` between two versions.

    Facts are joined on id, so a deleted and reloaded fact appears as two changes. A fact is
    ``restamped`` if only ``loaded_at`` changed. Applying the changes to ``before`` gives ``after``.
    """

    def pack_fact_struct(facts: DataFrame, alias: str) -> DataFrame:
        fact = F.struct(*FACT_KEY, "gdp_usd", "loaded_at")
        return facts.select("measurement_id", fact.alias(alias))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old["gdp_usd"].eqNullSafe(new["gdp_usd"]), "restamped")
        .otherwise("updated")
    )
    joined = pack_fact_struct(before, "old").join(
        pack_fact_struct(after, "new"), "measurement_id", "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "measurement_id",
        *(F.coalesce(new, old)[key].alias(key) for key in FACT_KEY),
        change_type.alias("change_type"),
        old["gdp_usd"].alias("old_value"),
        new["gdp_usd"].alias("new_value"),
        new["loaded_at"].alias("loaded_at"),
    )
