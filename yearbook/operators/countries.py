"""Country name history, entity resolution for country codes, and classifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators import graphs
from yearbook.operators.cleaning import drop_null_keys
from yearbook.operators.merge import get_latest_per_key
from yearbook.operators.skew import prepare_for_skew_join, with_group_minimum
from yearbook.runtime import checkpoint_result
from yearbook.schemas import DIM_COUNTRY, FACT, FACT_KEY

CLASSIFICATIONS = ("region", "income_level")


def build_name_history(observations: DataFrame) -> DataFrame:
    """Return every name seen for each code, with its date range and record count.

    The current name is the most frequent one on the code's latest ingest date, so an occasional
    misspelling is not treated as a rename. Ties go to the name that sorts last.
    """
    keys = ("country_iso3", "country_name")
    daily_counts = (
        drop_null_keys(observations, *keys).groupBy(*keys, "ingest_date").count()
    )
    history = checkpoint_result(
        daily_counts.groupBy(*keys).agg(
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
            F.sum("count").alias("record_count"),
            F.max_by("count", "ingest_date").alias("last_count"),
        )
    )
    current_name = F.max(F.struct("last_seen", "last_count", "country_name"))[
        "country_name"
    ]
    current = history.groupBy("country_iso3").agg(
        current_name.alias("country_name"), F.lit(True).alias("is_current")
    )
    return (
        history.drop("last_count")
        .join(current, list(keys), "left")
        .fillna({"is_current": False})
    )


def resolve_identities(observations: DataFrame) -> DataFrame:
    """Group codes transitively connected by shared names, keyed by each group's smallest code.

    Each code is linked to the smallest code for each of its names. This gives the same components
    as linking all pairs, with only one edge per (code, name) pair.
    """
    non_empty = observations.filter(
        (F.col("country_iso3") != "") & (F.col("country_name") != "")
    )
    pairs = checkpoint_result(
        non_empty.select(F.col("country_iso3").alias("node"), "country_name").distinct()
    )
    edges = checkpoint_result(
        with_group_minimum(pairs, ["country_name"], "node", "other")
    )

    # Count each name only at its smallest code so that it is counted once per identity.
    name_counts = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("other")).alias("names")
    )
    members = name_counts.join(
        graphs.find_connected_components(edges), "node", "left"
    ).select(
        F.col("node").alias("country_iso3"),
        F.coalesce("component", "node").alias("identity_key"),
        "names",
    )
    sizes = members.groupBy("identity_key").agg(
        F.count("*").alias("code_count"), F.sum("names").alias("name_count")
    )
    return members.join(prepare_for_skew_join(sizes), "identity_key").select(
        "country_iso3", "identity_key", "code_count", "name_count"
    )


def rank_codes(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the stored codes that share an identity, each with its ``rank`` and the ``survivor``.

    Codes are ranked by most recent ingest date, then highest row count on that date, then code.
    """
    daily_counts = checkpoint_result(
        observations.groupBy("country_iso3", "country_name", "ingest_date").count()
    )
    daily_code_counts = daily_counts.groupBy("country_iso3", "ingest_date").agg(
        F.sum("count").alias("rows")
    )
    latest_counts = get_latest_per_key(
        daily_code_counts, ["country_iso3"], "rows", "ingest_date"
    )
    codes = resolve_identities(daily_counts).join(latest_counts, "country_iso3")
    codes = codes.withColumnRenamed("country_iso3", "country_key")
    identity_window = Window.partitionBy("identity_key")
    rank_window = identity_window.orderBy(
        F.desc("ingest_date"), F.desc("rows"), "country_key"
    )
    ranked = codes.join(countries, "country_key", "left_semi").select(
        "country_key",
        F.row_number().over(rank_window).alias("rank"),
        F.first("country_key").over(rank_window).alias("survivor"),
        F.count("*").over(identity_window).alias("codes"),
    )
    return ranked.filter(F.col("codes") > 1).drop("codes")


def merge_country_rows(countries: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return one row per surviving code, with the top-ranked non-null value of each attribute."""

    def pick_top_ranked(attribute: str) -> Column:
        rank = F.when(F.isnotnull(attribute), F.coalesce("rank", F.lit(1)))
        return F.min_by(attribute, rank).alias(attribute)

    surviving_key = F.coalesce("survivor", "country_key").alias("country_key")
    members = countries.join(ranks, "country_key", "left")
    return members.groupBy(surviving_key).agg(
        *map(pick_top_ranked, ("country_name", *CLASSIFICATIONS))
    )


def merge_country_facts(facts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Remap facts to surviving codes. On a key collision, keep the top-ranked code's entire row."""
    remapped = facts.join(ranks, "country_key").withColumn(
        "country_key", F.col("survivor")
    )
    deduplicated = remapped.groupBy(*FACT_KEY).agg(
        F.min_by(F.struct(*FACT.columns), "rank").alias("fact")
    )
    return deduplicated.select("fact.*").unionByName(
        facts.join(ranks, "country_key", "left_anti")
    )


def with_source_keys(
    facts: DataFrame, original_facts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add each merged fact's original country code as ``source_key``.

    Only facts whose code is missing from the merged ``countries`` were remapped, so the lookup is
    limited to those.
    """
    remapped = original_facts.join(countries, "country_key", "left_anti")
    source_keys = remapped.select(FACT.key, F.col("country_key").alias("source_key"))
    joined = facts.join(source_keys, FACT.key, "left")
    return joined.withColumn("source_key", F.coalesce("source_key", "country_key"))


def _clean_classification(attribute: str) -> Column:
    """Return the trimmed classification, or null if it is undated, blank or too long."""
    value = F.trim(attribute)
    has_valid_length = F.length(value).between(1, DIM_COUNTRY.max_lengths[attribute])
    return F.when(F.col("published_on").isNotNull() & has_valid_length, value)


def apply_classifications(countries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Update the country dimension with the latest published region and income level.

    Each attribute is chosen independently and keeps its stored value if no valid one was published.
    """

    def get_latest_published(attribute: str) -> Column:
        value = _clean_classification(attribute)
        dated_value = F.when(
            value.isNotNull(), F.struct("published_on", value.alias("value"))
        )
        return F.max(dated_value)["value"].alias(f"published_{attribute}")

    published = profiles.groupBy("country_key").agg(
        *map(get_latest_published, CLASSIFICATIONS)
    )
    updates = {name: F.coalesce(f"published_{name}", name) for name in CLASSIFICATIONS}
    classified = countries.join(published, "country_key", "left").withColumns(updates)
    return DIM_COUNTRY.conform(classified)


def get_yearly_classification(profiles: DataFrame, attribute: str) -> DataFrame:
    """Return the latest valid ``attribute`` value for each country and publication year."""
    cleaned = profiles.withColumns(
        {
            attribute: _clean_classification(attribute),
            "time_key": F.year("published_on").cast("bigint"),
        }
    )
    keys = ("country_key", "time_key")
    latest = get_latest_per_key(
        drop_null_keys(cleaned, *keys, attribute), keys, attribute, "published_on"
    )
    return latest.drop("published_on")
