"""Growth correlations between countries and between indicators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators import graphs
from yearbook.operators.panel import BASE_INDICATOR, COUNTRY_YEAR
from yearbook.operators.series import NOISE_TOLERANCE, compute_growth_factors
from yearbook.operators.skew import FACTS_PER_TILE, prepare_for_skew_join, with_tiles
from yearbook.runtime import broadcast_if_small, register_module_by_value
from yearbook.schemas import SERIES_KEY

register_module_by_value(__name__)

MIN_COMMON_YEARS = 15
BLOC_CORRELATION_THRESHOLD = 0.8

# Below this ratio of centred to raw sum of squares, the variance has lost too much precision to use.
_MIN_VARIANCE_RATIO = 1e-4
_PAIRS_PER_BATCH = 512


def compute_country_correlations(
    facts: DataFrame,
    min_years: int = MIN_COMMON_YEARS,
    facts_per_tile: int = FACTS_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of log growth for each indicator and country pair.

    Only years common to both countries are used. Pairs with fewer than ``min_years`` common years,
    or with constant growth on either side in those years, are omitted.
    """

    def correlate_tile_pair(series: pa.Table) -> pa.Table:
        series = series.sort_by("country_key")
        left_idx, right_idx, year_counts, correlation = _correlate(series, min_years)
        return pa.table(
            {
                "indicator_key": series["indicator_key"].take(left_idx),
                "country_a": series["country_key"].take(left_idx),
                "country_b": series["country_key"].take(right_idx),
                "year_count": year_counts,
                "correlation": correlation,
            }
        )

    schema = """indicator_key string, country_a string, country_b string,
                year_count bigint, correlation double"""
    return _apply_to_tile_pairs(
        facts, min_years, facts_per_tile, correlate_tile_pair, schema
    )


def find_blocs(
    facts: DataFrame,
    threshold: float = BLOC_CORRELATION_THRESHOLD,
    min_years: int = MIN_COMMON_YEARS,
    facts_per_tile: int = FACTS_PER_TILE,
) -> DataFrame:
    """Find each indicator's connected components of countries with correlation >= ``threshold``.

    Each task emits one edge per country instead of every correlated pair, so the remaining graph
    is small, and has already converged for any indicator that fits in one tile.
    """

    def build_edges(series: pa.Table) -> pa.Table:
        series = series.sort_by("country_key")
        left_idx, right_idx, _, correlation = _correlate(series, min_years)
        is_strong = correlation >= threshold
        labels = _label_components(
            series.num_rows, left_idx[is_strong], right_idx[is_strong]
        )
        indicator = series["indicator_key"]
        country = series["country_key"]
        return pa.table(
            {"indicator_key": indicator, "node": country, "other": country.take(labels)}
        )

    schema = "indicator_key string, node string, other string"
    edges = _apply_to_tile_pairs(facts, min_years, facts_per_tile, build_edges, schema)
    members = graphs.find_connected_components(
        edges, ["indicator_key"]
    ).withColumnsRenamed({"node": "country_key", "component": "bloc_key"})
    bloc_keys = ["indicator_key", "bloc_key"]
    sizes = members.groupBy(*bloc_keys).agg(F.count("*").alias("bloc_size"))
    return members.join(prepare_for_skew_join(sizes), bloc_keys).select(
        *SERIES_KEY, "bloc_key", "bloc_size"
    )


def compute_leading_correlations(
    facts: DataFrame,
    leads: Sequence[int] = (0, 1, 2),
    base_indicator: str = BASE_INDICATOR,
    min_pairs: int = MIN_COMMON_YEARS,
) -> DataFrame:
    """Correlate each indicator's log growth with the base indicator's ``lead_years`` later.

    Observations are pooled across countries. The correlation is null if either side is constant.
    """
    is_base = F.col("indicator_key") == base_indicator
    shifted_base = (
        compute_growth_factors(facts.filter(is_base))
        .withColumn("lead_years", F.explode(F.array(*map(F.lit, leads))))
        .select(
            "country_key",
            (F.col("time_key") - F.col("lead_years")).alias("time_key"),
            "lead_years",
            F.col("log_growth").alias("base_growth"),
        )
    )
    x, y = F.col("log_growth"), F.col("base_growth")
    both_vary = (F.max(x) - F.min(x) >= NOISE_TOLERANCE) & (
        F.max(y) - F.min(y) >= NOISE_TOLERANCE
    )
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlation = F.when(
        both_vary, F.when(F.abs(pearson) <= NOISE_TOLERANCE, 0.0).otherwise(pearson)
    )
    return (
        compute_growth_factors(facts.filter(~is_base))
        .join(broadcast_if_small(shifted_base), list(COUNTRY_YEAR))
        .groupBy("indicator_key", "lead_years")
        .agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))
        .filter(F.col("pair_count") >= min_pairs)
    )


def _apply_to_tile_pairs(
    facts: DataFrame,
    min_years: int,
    facts_per_tile: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the series in each tile and each pair of tiles, per indicator.

    Each series is shuffled as a single row holding an array, which avoids materializing or
    shuffling a row per country pair and year.
    """
    series = (
        compute_growth_factors(facts)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("time_key", "log_growth")).alias("points"))
        .filter(F.size("points") >= min_years)
    )
    replicated_series = (
        with_tiles(series, facts, facts_per_tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    # The input is small but compute-heavy, so set the partition count to prevent AQE coalescing.
    group_keys = ("indicator_key", "low", "high")
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        replicated_series.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(func, schema)
    )


def _correlate(series: pa.Table, min_years: int) -> tuple[np.ndarray, ...]:
    """Return row indices, common-year counts and correlations for the pairs assigned to this group."""
    points = series["points"].combine_chunks()
    years, growth = (field.to_numpy() for field in points.flatten().flatten())
    unique_years, year_idx = np.unique(years, return_inverse=True)
    panel = np.full((series.num_rows, len(unique_years)), np.nan)
    panel[points.value_parent_indices().to_numpy(), year_idx] = growth

    year_counts, corr_matrix = _pearson_matrix(panel)
    is_assigned = series["partner"].to_numpy()[:, None] == series["tile"].to_numpy()
    left_idx, right_idx = np.nonzero(
        np.triu(is_assigned & (year_counts >= min_years), 1)
    )

    correlation = corr_matrix[left_idx, right_idx]
    unstable_idx = np.flatnonzero(np.isnan(correlation))
    for start in range(0, len(unstable_idx), _PAIRS_PER_BATCH):
        batch = unstable_idx[start : start + _PAIRS_PER_BATCH]
        correlation[batch] = _pearson_by_row(
            panel[left_idx[batch]], panel[right_idx[batch]]
        )
    correlation = np.where(
        np.abs(correlation) <= NOISE_TOLERANCE, 0, np.clip(correlation, -1, 1)
    )

    is_valid = ~np.isnan(correlation)
    left_idx = left_idx[is_valid]
    right_idx = right_idx[is_valid]
    return (
        left_idx,
        right_idx,
        year_counts[left_idx, right_idx].astype(np.int64),
        correlation[is_valid],
    )


def _pearson_matrix(panel: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute common-year counts and correlations for all row pairs using four matrix products.

    Sums of products suffer catastrophic cancellation when growth is nearly constant. Such pairs
    are left as NaN for ``_pearson_by_row`` to recompute.
    """
    present = np.isfinite(panel).astype(float)
    centred = np.nan_to_num(panel - np.nanmean(panel, axis=1, keepdims=True))
    counts, sums, sum_sq = (
        matrix @ present.T for matrix in (present, centred, centred**2)
    )
    means = sums / np.maximum(counts, 1)
    sum_sq_dev = sum_sq - sums * means
    sum_sq_dev[
        sum_sq_dev
        <= np.maximum(_MIN_VARIANCE_RATIO * sum_sq, counts * NOISE_TOLERANCE**2)
    ] = np.nan
    return counts, (centred @ centred.T - sums * means.T) / np.sqrt(
        sum_sq_dev * sum_sq_dev.T
    )


def _pearson_by_row(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate paired rows, centred on their shared observations; NaN if either is constant there."""
    overlap = np.isfinite(left + right)
    masked = np.where(overlap, (left, right), np.nan)
    both_vary = (
        np.fmax.reduce(masked, axis=2) - np.fmin.reduce(masked, axis=2)
        >= NOISE_TOLERANCE
    ).all(axis=0)
    means = np.where(overlap, masked, 0).sum(axis=2, keepdims=True) / overlap.sum(
        axis=1, keepdims=True
    )
    x, y = np.where(overlap, masked - means, 0)
    scale = np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
    return np.einsum("ij,ij->i", x, y) / np.where(both_vary, scale, np.nan)


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels
