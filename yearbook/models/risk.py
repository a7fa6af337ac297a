"""Estimate the probability that a newly published value will be revised.

The model has two levels. A base rate is estimated by status and by whether a value has conflicting
duplicates. That hazard is then scaled by each indicator's ratio of observed to expected revisions.
Both estimates are shrunk toward the average for small samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.revisions import filter_complete_observations
from yearbook.runtime import broadcast_if_small, materialize
from yearbook.schemas import OBSERVATION_KEY

# Pseudo-counts of examples and revisions that weight the prior against a group's observed data.
PRIOR_EXAMPLES = 20
PRIOR_REVISIONS = 3

_FEATURE_COLUMNS = ["status", "disputed"]


def build_revision_examples(observations: DataFrame) -> DataFrame:
    """Build one example per key with a value in both its indicator's first and last snapshots.

    ``revised`` is true if the two differ. ``status`` and ``disputed`` use only the first snapshot.
    """
    date_range = F.min("ingest_date").alias("first_date"), F.max("ingest_date").alias(
        "last_date"
    )
    indicator_dates = observations.groupBy("indicator_id").agg(*date_range)

    # Negate the date so a single max selects the earliest date and the largest value on it.
    negated_date = (-F.unix_date("ingest_date")).alias("earliness")
    first = F.max(F.struct(negated_date, "gdp_usd", "obs_status"))
    dated_value = F.struct("ingest_date", "gdp_usd")
    candidates = (
        filter_complete_observations(observations)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            *date_range,
            (first["gdp_usd"] != F.max(dated_value)["gdp_usd"]).alias("revised"),
            F.coalesce(first["obs_status"], F.lit("")).alias("status"),
            (first["gdp_usd"] != F.min(dated_value)["gdp_usd"]).alias("disputed"),
        )
    )
    matched = candidates.join(
        indicator_dates, ["indicator_id", "first_date", "last_date"]
    )
    return matched.filter(F.col("first_date") < F.col("last_date")).select(
        *OBSERVATION_KEY, "revised", *_FEATURE_COLUMNS
    )


def with_revision_risk(training: DataFrame, examples: DataFrame) -> DataFrame:
    """Fit the model on ``training`` and add the predicted revision ``risk`` to ``examples``."""
    revision_count = F.count_if("revised")
    num_examples, num_revised = training.agg(F.count("*"), revision_count).first()
    prior_rate = (num_revised + 1) / (num_examples + 2)
    smoothed_rate = (revision_count + PRIOR_EXAMPLES * prior_rate) / (
        F.count("*") + PRIOR_EXAMPLES
    )
    base_rates = broadcast_if_small(
        training.groupBy(*_FEATURE_COLUMNS).agg(smoothed_rate.alias("rate"))
    )

    def with_base_rate(df: DataFrame) -> DataFrame:
        return df.join(base_rates, _FEATURE_COLUMNS, "left").fillna(
            {"rate": prior_rate}
        )

    hazard_ratio = (revision_count + PRIOR_REVISIONS) / (
        F.sum("rate") + PRIOR_REVISIONS
    )
    indicator_ratios = (
        with_base_rate(training)
        .groupBy("indicator_id")
        .agg(hazard_ratio.alias("excess"))
    )
    scored = with_base_rate(examples).join(
        broadcast_if_small(indicator_ratios), "indicator_id", "left"
    )
    risk = 1 - F.pow(1 - F.col("rate"), F.coalesce("excess", F.lit(1.0)))
    return scored.select(*examples.columns, risk.alias("risk"))


def backtest(observations: DataFrame) -> DataFrame:
    """Train on examples from even years and score those from odd years."""
    examples = materialize(build_revision_examples(observations), "revision-examples")
    is_even = F.col("year") % 2 == 0
    scored = with_revision_risk(examples.filter(is_even), examples.filter(~is_even))
    return scored.select(*OBSERVATION_KEY, "revised", "risk")
