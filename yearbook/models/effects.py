"""Two-way fixed effects: model each indicator's log values as a country plus a year effect.

The panel is unbalanced, so the effects are not simple means. Country effects are eliminated within
each tile of complete series, leaving one normal equation per year. These are summed across tiles
and solved directly, without iteration and without loading a large indicator into a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.series import filter_positive_facts
from yearbook.operators.skew import FACTS_PER_TILE, with_tiles
from yearbook.runtime import register_module_by_value
from yearbook.schemas import FACT_KEY

register_module_by_value(__name__)

_TILE_KEY = ["indicator_key", "tile"]
_TILE_YEARS_SCHEMA = "indicator_key string, tile int, years array<bigint>"
_EQUATIONS_SCHEMA = f"{_TILE_YEARS_SCHEMA}, lhs array<double>, rhs array<double>"
_SOLUTION_SCHEMA = f"{_TILE_YEARS_SCHEMA}, effects array<double>"


def fit_two_way_effects(
    facts: DataFrame, facts_per_tile: int = FACTS_PER_TILE
) -> DataFrame:
    """Return each positive fact's least-squares ``fitted_value`` and actual-to-fitted ratio."""
    # Shuffle the facts once and reuse the partitioning for both the fit and the final join.
    panel = (
        with_tiles(filter_positive_facts(facts), facts, facts_per_tile)
        .select(*FACT_KEY, "tile", F.ln("gdp_usd").alias("level"))
        .repartition(*_TILE_KEY)
    )
    equations = panel.groupBy(*_TILE_KEY).applyInArrow(
        _build_year_equations, _EQUATIONS_SCHEMA
    )
    solutions = equations.groupBy("indicator_key").applyInArrow(
        _solve_year_effects, _SOLUTION_SCHEMA
    )

    year_effect = F.element_at(
        "effects", F.array_position("years", F.col("time_key")).cast("int")
    )
    # Include the tile in the partition key so the window reuses the join's partitioning.
    country_effect = F.avg("rest").over(Window.partitionBy(*_TILE_KEY, "country_key"))
    residuals = (
        panel.join(solutions, _TILE_KEY, "left")
        .withColumn("rest", F.col("level") - year_effect)
        .withColumn("residual", F.col("rest") - country_effect)
    )
    return residuals.select(
        *FACT_KEY,
        F.exp(F.col("level") - F.col("residual")).alias("fitted_value"),
        F.exp("residual").alias("residual_ratio"),
    )


def _build_year_equations(tile: pa.Table) -> pa.Table:
    """Build one tile's contribution to the normal equations for the year effects."""
    country_idx = (
        tile["country_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    years, year_idx = np.unique(tile["time_key"].to_numpy(), return_inverse=True)
    log_values = tile["level"].to_numpy()

    incidence = np.zeros((country_idx.max() + 1, len(years)))
    incidence[country_idx, year_idx] = 1
    year_counts = incidence.sum(axis=1)
    demeaned = (
        log_values - (np.bincount(country_idx, log_values) / year_counts)[country_idx]
    )
    lhs = np.diag(incidence.sum(axis=0)) - incidence.T @ (
        incidence / year_counts[:, None]
    )
    return pa.table(
        {
            "indicator_key": tile["indicator_key"][:1],
            "tile": tile["tile"][:1],
            "years": [years],
            "lhs": [lhs.ravel()],
            "rhs": [np.bincount(year_idx, demeaned)],
        }
    )


def _solve_year_effects(equations: pa.Table) -> pa.Table:
    """Sum and solve an indicator's normal equations, returning the year effects for each tile.

    The system is singular, since country and year effects are identified only up to a constant.
    Every solution gives the same fitted values, so the minimum-norm solution is used.
    """
    tile_years, tile_lhs, tile_rhs = (
        equations[name].to_numpy() for name in ("years", "lhs", "rhs")
    )
    years = np.unique(np.concatenate(tile_years))
    lhs = np.zeros((len(years), len(years)))
    rhs = np.zeros(len(years))
    year_indices = [np.searchsorted(years, subset) for subset in tile_years]
    for idx, partial_lhs, partial_rhs in zip(
        year_indices, tile_lhs, tile_rhs, strict=True
    ):
        lhs[np.ix_(idx, idx)] += partial_lhs.reshape(len(idx), -1)
        rhs[idx] += partial_rhs
    effects = np.linalg.lstsq(lhs, rhs, rcond=1e-12)[0]
    tiles = equations.select(["indicator_key", "tile", "years"])
    return tiles.append_column(
        "effects", pa.array([effects[idx] for idx in year_indices])
    )
