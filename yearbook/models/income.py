"""Predict a country's income level from its indicator values relative to other countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.cleaning import drop_null_keys
from yearbook.operators.series import NOISE_TOLERANCE, filter_positive_facts
from yearbook.runtime import checkpoint_result


def build_country_features(facts: DataFrame) -> DataFrame:
    """Compute each country's mean log deviation from its peers and the deviation's yearly slope.

    Peers are the other countries with the same indicator and year, which cancels out units and
    inflation. A country with no peers in any year gets the neutral value 0.
    """
    peer_window = Window.partitionBy("indicator_key", "time_key")
    log_value = F.ln("gdp_usd")
    deviation = F.when(
        F.count("*").over(peer_window) > 1,
        log_value - F.avg(log_value).over(peer_window),
    )
    features = (
        filter_positive_facts(facts)
        .withColumn("lead", deviation)
        .groupBy("country_key")
        .agg(
            F.avg("lead").alias("standing"),
            F.regr_slope("lead", "time_key").alias("catching_up"),
        )
    )
    return features.fillna(0.0)


def predict_income_levels(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each country's stored level and ``predicted_level`` from linear discriminant analysis.

    Features are assumed independent, so the model is a count, mean and sum of squared deviations
    per level and feature. Each country's contribution is subtracted before it is scored, giving
    exact leave-one-out predictions without training a model per country. After feature extraction,
    the data is on the scale of the country dimension.
    """
    features = build_country_features(facts)
    feature_cols = [name for name in features.columns if name != "country_key"]
    labelled = checkpoint_result(
        features.join(countries.select("country_key", "income_level"), "country_key")
    )
    feature_values = labelled.unpivot(
        ["country_key", "income_level"], feature_cols, "feature", "x"
    )
    class_stats = (
        drop_null_keys(feature_values, "income_level")
        .groupBy("feature", F.col("income_level").alias("level"))
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean"),
            (F.var_pop("x") * F.count("*")).alias("squares"),
        )
    )

    x, n, mean = F.col("x"), F.col("n"), F.col("mean")
    in_class = F.col("level").eqNullSafe(F.col("income_level")).cast("int")
    loo_mean = mean + in_class * (mean - x) / (n - in_class)
    loo_stats = (
        feature_values.join(class_stats, "feature")
        .filter(n > in_class)
        .withColumns(
            {
                "n": n - in_class,
                "mean": loo_mean,
                "squares": F.col("squares") - in_class * (x - mean) * (x - loo_mean),
            }
        )
    )
    feature_window = Window.partitionBy("country_key", "feature")
    pooled_variance = (
        F.sum("squares").over(feature_window) / F.sum(n).over(feature_window)
        + NOISE_TOLERANCE
    )
    predictions = (
        loo_stats.withColumn("misfit", (x - mean) * (x - mean) / (2 * pooled_variance))
        .groupBy("country_key", "level")
        .agg((F.ln(F.max(n)) - F.sum("misfit")).alias("score"))
        .groupBy("country_key")
        .agg(F.max(F.struct("score", "level"))["level"].alias("predicted_level"))
    )
    return labelled.select("country_key", "income_level").join(
        predictions, "country_key", "left"
    )
