"""Allow or block URLs using explicit rules, falling back to host scores from the link graph.

Trust propagates from trusted hosts along outgoing links, as personalised PageRank. Distrust
propagates backwards from blocked hosts to the hosts that link to them. A host is blocked if its
distrust reaches a threshold and exceeds its trust.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.corpus import stored
from yearbook.operators.merge import union_all
from yearbook.operators.skew import prepare_for_skew_join
from yearbook.runtime import broadcast_if_small, observe_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
# Maximum total underestimate across all scores, as a fraction of the distrust threshold.
_SCORE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``seeds`` has ``host`` and ``verdict``. The
    longest matching rule applies, with ties broken by rule order. If no rule matches, the host's
    scores determine the verdict.

    Every input row is returned, including duplicates and rows with a null id. A URL that is null or
    lacks ``://`` gets an empty host and path and is allowed. Hosts unreachable from any seed are
    also allowed by default. Null HTML contributes no links.
    """
    tolerance = max(_SCORE_TOLERANCE * min_distrust, sys.float_info.epsilon)
    scores = broadcast_if_small(
        compute_host_scores(extract_host_links(pages), seeds, tolerance=tolerance)
    )
    scored = apply_rules(pages, rules).join(scores, "host", "left")
    scored = scored.fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's id, ``host`` and ``path``, plus ``rule`` and ``verdict`` if one matches."""
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    urls = pages.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    return urls.withColumn("outcome", best_match).select(
        "page_id", "host", "path", "outcome.*"
    )


def select_seed_hosts(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str]
) -> DataFrame:
    """Derive seeds (``host`` and ``verdict``) for a crawl that has no curated list.

    A host is blocked if any word in its name is in ``blocked_words``. Otherwise it takes the
    verdict that the rules assign to more than half of its pages, if there is one.
    """
    padded_host = F.concat(F.lit("."), "host", F.lit("."))
    blocked_pattern = "|".join(f"[.-]{re.escape(word)}[.-]" for word in blocked_words)
    verdict = F.when(
        padded_host.rlike(blocked_pattern) if blocked_pattern else F.lit(False), BLOCK
    )
    for label in (ALLOW, BLOCK):
        verdict = verdict.when(
            2 * F.count_if(F.col("verdict") == label) > F.count("*"), label
        )
    hosts = apply_rules(pages, rules).filter(F.col("host") != "").groupBy("host")
    return hosts.agg(verdict.alias("verdict")).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct links from a ``source`` to a ``target`` host, excluding self-links."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        _extract_host().alias("source"), F.explode(linked_hosts).alias("target")
    )
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    return links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    Each seed starts with unit mass, so scores do not shrink as the graph grows. A host retains
    ``1 - damping`` of its incoming mass and splits the rest among its neighbours. Both random walks
    advance in the same join until each has a residual mass of at most ``tolerance``. Each walk's
    total underestimate is then below ``tolerance``, regardless of the number of seeds.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the damping must be at least 0 and below 1, and the tolerance positive"
        )
    transitions = stored(_build_transitions(stored(links, "host-links")), "host-steps")
    frontier = (
        seeds.select("verdict", "host")
        .dropna()
        .distinct()
        .withColumn("mass", F.lit(1.0))
    )
    frontier, residual_mass = _materialize_with_mass(frontier)
    frontiers = [frontier]
    while max(residual_mass.values()) > tolerance:
        contributions = frontier.join(transitions, ["verdict", "host"]).groupBy(
            "verdict", "neighbour"
        )
        incoming_mass = contributions.agg(
            F.sum(F.col("mass") * F.col("share") * damping).alias("mass")
        )
        frontier, residual_mass = _materialize_with_mass(
            incoming_mass.withColumnRenamed("neighbour", "host")
        )
        frontiers.append(frontier)
    trust, distrust = (_sum_mass(verdict) * (1 - damping) for verdict in (ALLOW, BLOCK))
    return (
        union_all(frontiers)
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
    )


def _build_transitions(links: DataFrame) -> DataFrame:
    """Compute each walk's transition probability (``share``) from ``host`` to ``neighbour``."""
    stack_expr = f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source)"
    edges = links.selectExpr(f"{stack_expr} AS (verdict, host, neighbour)")
    weights = edges.groupBy("verdict", "host").agg((1 / F.count("*")).alias("share"))
    return edges.join(prepare_for_skew_join(weights), ["verdict", "host"])


def _materialize_with_mass(frontier: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    observed, metrics = observe_metrics(
        frontier, **{verdict: _sum_mass(verdict) for verdict in (ALLOW, BLOCK)}
    )
    return stored(observed, "host-wave"), metrics.get


def _sum_mass(verdict: str) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("verdict") == verdict, F.col("mass"))), F.lit(0.0)
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
