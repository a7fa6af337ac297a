"""All hosts and pages in these tests are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    collect_rows,
    run_sql,
)
from yearbook.llm import queries, queries_sql
from yearbook.llm.queries import SPAM_WORDS, URL_RULES
from yearbook.llm.url_filter import (
    extract_host_links,
    compute_host_scores,
    classify_urls,
    select_seed_hosts,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, verdict string"


def page_row(page_id: int, host: str, *targets: str) -> tuple:
    return (
        page_id,
        f"http://{host}/",
        "".join(f'<a href="https://{t}/x">x</a>' for t in targets),
    )


def test_rule_matching_and_url_edge_cases(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (
            "http://example.com/de/#://b.org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://a.net?q=/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [(None, url, None) for url, *_ in cases])
    )
    result_df = classify_urls(
        pages_df,
        URL_RULES,
        create_df(spark, SEEDS_SCHEMA, [(None, "block"), ("a.net", None)]),
    )
    assert_rows_equal(
        result_df, [(None, *expected, 0.0, 0.0) for _, *expected in cases]
    )


def test_extracts_links_between_hosts(spark):
    html = """<A class=x HREF='//B.test?q'> <a href=http://c.test>  <a href="https://a.test/self">
        <a href="/relative"> <a data-href="//d.test"> <img src="//e.test"> <a href="//b.test/">"""
    rows = [
        (1, "http://a.test", "<p>" * 300_000 + html),
        (2, None, html),
        (3, "http://z.test", ""),
    ]
    assert_rows_equal(
        extract_host_links(create_df(spark, PAGES_SCHEMA, rows)),
        [("a.test", "b.test"), ("a.test", "c.test")],
    )


def test_distrust_blocks_linking_hosts_unless_outweighed_by_trust(spark):
    rows = [
        page_row(1, "library.test", "news.test"),
        page_row(2, "news.test", "farm.test"),
        page_row(3, "farm.test", "scam.test"),
        page_row(4, "scam.test", "victim.test"),
        page_row(5, "victim.test"),
        page_row(6, "feeder.test", "farm.test"),
        page_row(7, "news.test", "weather.test", "sport.test"),
    ]
    seeds_df = create_df(
        spark, SEEDS_SCHEMA, [("library.test", "allow"), ("scam.test", "block")]
    )
    blocked_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, rows), [], seeds_df
    ).filter("verdict = 'block'")
    assert_rows_equal(
        blocked_df.select("host"), [("scam.test",), ("farm.test",), ("feeder.test",)]
    )


def test_unlinked_seeds_do_not_affect_verdicts_or_scores(spark):
    rows = [
        page_row(1, "library.test", "news.test"),
        page_row(2, "news.test", "farm.test", "weather.test", "sport.test"),
        page_row(3, "farm.test", "scam.test"),
        page_row(4, "feeder.test", "farm.test"),
    ]
    seeds = [("library.test", "allow"), ("scam.test", "block")]
    unlinked_seeds = [
        (f"{verdict}{n}.test", verdict)
        for verdict in ("allow", "block")
        for n in range(3000)
    ]
    baseline_df, result_df = (
        classify_urls(
            create_df(spark, PAGES_SCHEMA, rows),
            [],
            create_df(spark, SEEDS_SCHEMA, seed_rows),
        )
        for seed_rows in (seeds, seeds + unlinked_seeds)
    )
    assert_rows_equal(
        result_df.filter("verdict = 'block'").select("host"),
        [("farm.test",), ("feeder.test",)],
    )
    assert_rows_equal(result_df, collect_rows(baseline_df))


@pytest.mark.parametrize("min_distrust", [1e-8, 0.0])
def test_low_threshold_blocks_host_with_small_distrust_score(spark, min_distrust):
    rows = [
        page_row(0, f"{hop}-{n}.test", f"{hop - 1}-0.test")
        for hop in (1, 2, 3)
        for n in range(99)
    ]
    rows += [page_row(0, "near.test", "3-0.test"), page_row(1, "far.test", "near.test")]
    seeds_df = create_df(spark, SEEDS_SCHEMA, [("0-0.test", "block")])
    result_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, rows), [], seeds_df, min_distrust
    )
    farthest_page = result_df.filter("page_id = 1").first()
    assert (farthest_page["verdict"], farthest_page["distrust"]) == (
        "block",
        pytest.approx(0.15 * 0.85**5 / 99**3),
    )


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(0)
    edges = {tuple(rng.sample(range(25), 2)) for _ in range(60)} | {
        (n, 0) for n in range(1, 12)
    }
    links_df = create_df(
        spark, "source string, target string", [(str(a), str(b)) for a, b in edges]
    )
    seeds_df = create_df(
        spark,
        SEEDS_SCHEMA,
        [("3", "allow"), ("4", "allow"), ("4", "allow"), ("0", "block")],
    )
    actual = np.zeros((25, 2))
    for host, *scores in collect_rows(
        compute_host_scores(links_df, seeds_df, damping=0.5, tolerance=1e-3)
    ):
        actual[int(host)] = scores
    adjacency = np.zeros((25, 25))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    for scores, matrix, seed_nodes in zip(
        actual.T, (adjacency, adjacency.T), ([3, 4], [0]), strict=True
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(25) - 0.5 * transition_matrix.T, 0.5 * np.isin(range(25), seed_nodes)
        )
        assert scores == pytest.approx(expected, abs=1e-3)


def test_selects_seeds_by_hostname_and_majority_rule_verdict(spark):
    urls = [
        "free-bets.org/fr/",
        "alphabets.org/",
        "a.org/fr/",
        "a.org/fr/",
        "a.org/",
        "b.net/",
    ]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(0, f"http://{url}", "") for url in urls]
    )
    expected = [("free-bets.org", "block"), ("a.org", "allow"), ("b.net", "block")]
    assert_rows_equal(select_seed_hosts(pages_df, URL_RULES, SPAM_WORDS), expected)


def test_empty_input(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [])
    assert classify_urls(
        pages_df, URL_RULES, select_seed_hosts(pages_df, URL_RULES, [])
    ).isEmpty()


def test_query_classifies_every_page(spark, sample_data):
    result_df = queries.url_verdicts(spark, sample_data)
    expected = run_sql(sample_data, queries_sql.MATCHING_URL_RULES)
    assert_tables_equal(result_df.select("page_id", "host", "path", "rule"), expected)
    rule_verdicts = set(collect_rows(result_df.select("rule", "verdict").dropna()))
    assert rule_verdicts and rule_verdicts <= {
        (str(rule), rule.verdict) for rule in URL_RULES
    }
