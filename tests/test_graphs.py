import random

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    collect_rows,
    run_sql,
)
from yearbook.operators import comovement, graphs
from yearbook.queries import reports_sql
from yearbook.schemas import FACT
from yearbook.sources.tables import read_table


def brute_force_components(edges):
    components = {}
    for scope, *endpoints in edges:
        merged = set().union(
            *(components.get((scope, node), {node}) for node in endpoints)
        )
        components |= {(scope, node): merged for node in merged}
    return [
        (*key, min(component))
        for key, component in components.items()
        if len(component) > 1
    ]


def test_connected_components_on_chain_hub_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:], strict=False)]
    edges += [("hub", 999, leaf) for leaf in range(300)] * 2
    edges += [("tangle", rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    edges += [("alone", 1, 1)]
    actual = graphs.find_connected_components(
        create_df(spark, "scope string, node int, other int", edges), ["scope"]
    )
    assert_rows_equal(actual, brute_force_components(edges))


def test_correlations_and_blocs_are_independent_of_tile_size(spark, awkward_data):
    facts = read_table(spark, awkward_data, FACT)
    expected_pairs = run_sql(awkward_data, reports_sql.COUNTRY_CORRELATIONS)
    expected_blocs = run_sql(awkward_data, reports_sql.COMOVEMENT_BLOCS)
    assert expected_pairs.num_rows > 100 and expected_blocs.num_rows > 20
    assert_tables_equal(
        comovement.compute_country_correlations(facts, facts_per_tile=100),
        expected_pairs,
    )
    assert_tables_equal(
        comovement.find_blocs(facts, facts_per_tile=100), expected_blocs
    )


def test_correlation_is_numerically_stable_for_near_constant_growth(spark):
    noise = np.random.default_rng(1).normal(0, 1e-7, (2, 20))
    noise[1] += noise[0]
    growth_rates = {
        "AA": [0, 7, *(0.03 + noise[0])],
        "BB": [0, *(0.05 + noise[1])],
        "CC": [0, *(0.05 + noise[1] / 1000)],
    }
    rows = [
        (0, code, 2020 - years_back, "GDP", value, None)
        for code, rates in growth_rates.items()
        for years_back, value in enumerate(np.exp(np.cumsum(rates))[::-1].tolist())
    ]
    actual = collect_rows(
        comovement.compute_country_correlations(create_df(spark, FACT, rows))
    )
    assert actual == [
        ("GDP", "AA", "BB", 20, pytest.approx(np.corrcoef(noise)[0, 1], abs=1e-7))
    ]
