from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
)
from tests.support import assert_rows_equal, create_df, collect_rows
from yearbook.llm import queries
from yearbook.llm.hamming import allocate_thresholds, find_close_pairs, plan_search
from yearbook.llm.simhash import find_near_duplicates


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in texts_by_id(rows).items()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id in fingerprints
    ]


def create_fingerprints_df(spark, fingerprints):
    return create_df(
        spark, "fingerprint long", [(signed(value),) for value in fingerprints]
    ).repartition(3)


def test_query_matches_brute_force(spark, larger_data):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force(read_sample_rows(larger_data))
    ]
    assert_rows_equal(queries.simhash_groups(spark, larger_data), expected)


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(1, 3300).split()
    rows = [
        (100 - offset, " ".join(words[offset : 3000 + offset])) for offset in range(90)
    ]
    rows += [(200, "Two WORDS"), (201, "two\nwords"), (202, "É"), (203, "é")]
    expected = brute_force(rows)
    fingerprints = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        (value ^ fingerprints[group_id]).bit_count() > 2
        for _, value, group_id in expected
    )
    result_df = find_near_duplicates(create_documents_df(spark, rows))
    assert_rows_equal(
        result_df,
        [(doc_id, signed(value), group_id) for doc_id, value, group_id in expected],
    )


def test_edge_case_rows(spark):
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in brute_force(EDGE_CASE_ROWS)
    ]
    assert_rows_equal(find_near_duplicates(create_edge_case_documents(spark)), expected)


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("distance", "partitions"), [(0, None), (2, None), (2, 2), (4, 3), (2, 5)]
)
def test_search_finds_all_pairs_in_skewed_fingerprints(spark, distance, partitions):
    rng = random.Random(distance)
    centres = [rng.getrandbits(rng.choice((12, 40, 64))) for _ in range(200)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(900)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    close_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    expected = {tuple(sorted(map(signed, pair), reverse=True)) for pair in close_pairs}
    assert (
        set(
            collect_rows(
                find_close_pairs(
                    create_fingerprints_df(spark, fingerprints), distance, partitions
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(("partitions", "max_bucket"), [(None, 10), (2, 1)])
def test_oversized_buckets_use_lookups_without_missing_pairs(
    spark, partitions, max_bucket
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64)] * 20 + [rng.getrandbits(64) for _ in range(20)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(1500)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    close_pairs = (
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2
    )
    expected = {tuple(sorted(map(signed, pair), reverse=True)) for pair in close_pairs}
    pairs_df = find_close_pairs(
        create_fingerprints_df(spark, fingerprints), 2, partitions, max_bucket
    )
    assert "lookups" in pairs_df._jdf.queryExecution().toString()
    assert set(collect_rows(pairs_df)) == expected


def test_plan_groups_correlated_bits_into_skipped_partition(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    fingerprints = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice((0, correlated_mask))
        for _ in range(4000)
    ]
    plan = plan_search(create_fingerprints_df(spark, fingerprints), 2)
    assert sorted(plan.partitions[0]) == list(range(0, 64, 3))
    thresholds = plan.thresholds(np.array(fingerprints, np.uint64))
    assert set(thresholds[0]) == {-1} and set(thresholds.sum(axis=0)) == {0}


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 20, 5)).cumsum(axis=2)
    thresholds, min_costs = allocate_thresholds(list(costs))
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query in range(20):
        total_costs = {
            allocation: costs[range(3), query, allocation].sum()
            for allocation in valid_allocations
        }
        assert tuple(thresholds[:, query] + 1) == min(total_costs, key=total_costs.get)
        assert min_costs[query] == pytest.approx(min(total_costs.values()))
