"""Find all pairs of 64-bit fingerprints within a Hamming distance (general pigeonhole principle).

Split the bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any matching pair is then within the threshold on at least
one partition. Every such allocation has full recall, so each fingerprint uses its cheapest one: it
skips partitions where its key is frequent and searches a larger radius where it is rare. Grouping
correlated bits creates this difference in selectivity between partitions. See Qin et al., "GPH:
Similarity Search in Hamming Space" (2018).

A large cluster of near-duplicates can produce a skewed bucket on every partition. Skewed buckets
skip pairwise comparison: each probe instead enumerates and looks up its possible matches in the
bucket. This finds the same pairs at a fixed cost per probe, distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.runtime import broadcast_if_small

BITS = 64

# Shuffling one probe costs about as much as comparing this many pairs.
_PROBE_COST = 16
# Candidate counts are estimated from exact histograms of at most this many bits each.
_SLICE_BITS = 11
_BUCKET_COLUMNS = ["partition", "key"]


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Pair each ``fingerprint`` with every smaller one (``lesser``) within ``max_distance`` bits.

    The input must be a materialized table of distinct fingerprints, which bounds the matches per
    fingerprint. A pair is returned once for every bit partition that finds it.

    ``num_partitions`` and ``max_bucket_size`` affect only performance. By default, the number of
    bit partitions is derived from the fingerprint count, and ``max_bucket_size`` is the size above
    which lookups are cheaper than pairwise comparison.
    """
    plan = plan_search(fingerprints, max_distance, num_partitions)
    probes = fingerprints.mapInArrow(
        plan.probes, "partition int, key long, fingerprint long"
    )
    masks = (int(_bit_mask(bits).view(np.int64)) for bits in plan.partitions)
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = F.posexplode(keys).alias("partition", "key")
    index = fingerprints.select(entries, F.col("fingerprint").alias("lesser"))
    hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("lesser")))
    is_match = (F.col("lesser") < F.col("fingerprint")) & (
        hamming_distance <= max_distance
    )
    is_skewed = F.col("count") > (max_bucket_size or plan.lookup_cost())
    skewed_keys = broadcast_if_small(
        index.groupBy(_BUCKET_COLUMNS).count().filter(is_skewed).select(_BUCKET_COLUMNS)
    )
    candidates = probes.join(
        index.join(skewed_keys, _BUCKET_COLUMNS, "left_anti"), _BUCKET_COLUMNS
    )
    verified_pairs = candidates.filter(is_match).select("fingerprint", "lesser")
    if skewed_keys.isEmpty():
        return verified_pairs
    skewed_probes = probes.join(skewed_keys, _BUCKET_COLUMNS, "left_semi")
    lookups = skewed_probes.mapInArrow(plan.lookups, "fingerprint long, lesser long")
    return verified_pairs.unionByName(
        lookups.join(fingerprints.toDF("lesser"), "lesser", "left_semi")
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to estimate their candidate counts.

    For each slice of a partition, ``shares[value, d]`` is the fraction of all fingerprints that
    differ from that value in exactly d of the slice's bits.
    """

    distance: int
    size: float
    partitions: Sequence[Sequence[int]]
    shares: Sequence[Sequence[np.ndarray]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by partition and fingerprint."""
        costs = []
        for bits, tables in zip(self.partitions, self.shares, strict=True):
            distance_pmf = np.eye(1, self.distance + 1)
            for bit_slice, table in zip(_slice_bits(bits), tables, strict=True):
                distance_pmf = _convolve_rows(
                    distance_pmf, table[_gather_bits(fingerprints, bit_slice)]
                )
            costs.append(_threshold_costs(self.size * distance_pmf, len(bits)))
        return allocate_thresholds(costs)[0]

    def probes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every key within each fingerprint's threshold on each partition."""
        for fingerprints in map(_unsigned_fingerprints, batches):
            thresholds = self.thresholds(fingerprints)
            for partition_id, bits in enumerate(self.partitions):
                for radius in range(thresholds[partition_id].max(initial=-1) + 1):
                    queries = fingerprints[thresholds[partition_id] >= radius]
                    for flipped_bits in combinations(bits, radius):
                        keys = (queries ^ _bit_mask(flipped_bits)) & _bit_mask(bits)
                        partition_ids = np.full(len(queries), partition_id, np.int32)
                        columns = [
                            partition_ids,
                            keys.view(np.int64),
                            queries.view(np.int64),
                        ]
                        yield pa.record_batch(
                            columns, ["partition", "key", "fingerprint"]
                        )

    def lookups(self, probes: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each probe, yield every smaller value within the distance that has the probe's key."""
        for batch in probes:
            fingerprints = _unsigned_fingerprints(batch)
            keys = batch["key"].to_numpy().view(np.uint64)
            for partition_id, bits in enumerate(self.partitions):
                in_partition = batch["partition"].to_numpy() == partition_id
                yield from self._lesser_values(
                    fingerprints[in_partition], keys[in_partition], bits
                )

    def _lesser_values(
        self, fingerprints: np.ndarray, keys: np.ndarray, bits: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        nearest = fingerprints & ~_bit_mask(bits) | keys
        max_radii = self.distance - np.bitwise_count(nearest ^ fingerprints).astype(int)
        for radius in range(max_radii.max(initial=-1) + 1):
            queries = fingerprints[max_radii >= radius].view(np.int64)
            centres = nearest[max_radii >= radius]
            for flipped_bits in combinations(set(range(BITS)) - set(bits), radius):
                candidates = (centres ^ _bit_mask(flipped_bits)).view(np.int64)
                is_smaller = candidates < queries
                yield pa.record_batch(
                    [queries[is_smaller], candidates[is_smaller]],
                    ["fingerprint", "lesser"],
                )

    def lookup_cost(self) -> int:
        """Return the worst-case cost of ``lookups`` for one probe, measured in comparisons."""
        num_non_key_bits = BITS - min(map(len, self.partitions))
        num_lookups = sum(
            comb(num_non_key_bits, radius) for radius in range(self.distance + 1)
        )
        return min(_PROBE_COST * num_lookups, np.iinfo(np.int64).max)


def plan_search(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None = None
) -> SearchPlan:
    """Partition the bits and build fixed-size histograms of their values over all fingerprints."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be at least 0 and below {BITS}")
    moments = _sum_over_batches(fingerprints, _bit_moments)
    num_rows = max(moments[BITS, BITS], 1)
    groups = group_bits(
        moments / num_rows,
        num_partitions or _choose_partition_count(num_rows, max_distance),
    )
    slices = [bit_slice for bits in groups for bit_slice in _slice_bits(bits)]
    histograms = iter(
        _sum_over_batches(fingerprints, partial(_histograms, slices)) / num_rows
    )
    distance_tables = [
        [
            _histogram_by_distance(next(histograms), len(bit_slice), max_distance)
            for bit_slice in _slice_bits(bits)
        ]
        for bits in groups
    ]
    return SearchPlan(max_distance, num_rows, groups, distance_tables)


def group_bits(moments: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Greedily fill each partition with the bits most correlated with those already in it."""
    means = moments[BITS, :BITS]
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    covariance = moments[:BITS, :BITS] - np.outer(means, means)
    abs_corr = np.abs(covariance / np.outer(stddevs, stddevs))
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        group = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(
                        abs_corr[group or unassigned][:, unassigned]
                        .sum(axis=0)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest full-recall thresholds by partition and query, and each query's cost.

    ``costs[partition][query, units]`` is the cost of the threshold ``units - 1``. Dynamic
    programming allocates a budget equal to the largest ``units`` index across the partitions.
    """
    num_queries, num_options = costs[0].shape
    min_costs = costs[0]
    choices = [np.broadcast_to(np.arange(num_options), (num_queries, num_options))]
    for cost in costs[1:]:
        totals = np.full((num_options, num_queries, num_options), np.inf)
        for units in range(num_options):
            totals[units, :, units:] = (
                cost[:, [units]] + min_costs[:, : num_options - units]
            )
        min_costs = totals.min(axis=0)
        choices.append(totals.argmin(axis=0))
    remaining = np.full(num_queries, num_options - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(num_queries), remaining])
        remaining = remaining - allocated[-1]
    return np.array(allocated[::-1]) - 1, min_costs[:, -1]


def _threshold_costs(candidate_counts: np.ndarray, width: int) -> np.ndarray:
    """Compute the cost of each threshold, starting at -1, from candidate counts by exact distance."""
    probe_counts = np.array(
        [comb(width, radius) for radius in range(candidate_counts.shape[1])], float
    )
    return np.pad(
        (candidate_counts + _PROBE_COST * probe_counts).cumsum(axis=1), ((0, 0), (1, 0))
    )


def _choose_partition_count(num_rows: float, max_distance: int) -> int:
    """Choose the cheapest partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        candidate_counts = [
            [
                num_rows * comb(width, radius) / 2**width
                for radius in range(max_distance + 1)
            ]
        ]
        return allocate_thresholds(
            [_threshold_costs(np.array(candidate_counts), width)] * num_partitions
        )[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def _sum_over_batches(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-shape statistic over all batches."""
    zero = statistic(np.zeros(0, np.uint64)).astype(float)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(map(statistic, map(_unsigned_fingerprints, batches)), zero).ravel()
        yield pa.record_batch([sums.nonzero()[0], sums[sums != 0]], ["cell", "amount"])

    by_cell = fingerprints.mapInArrow(
        compute_partial_sums, "cell long, amount double"
    ).groupBy("cell")
    cell_indices, cell_sums = by_cell.sum("amount").toArrow().columns
    total = zero.copy()
    total.put(cell_indices.to_numpy(), cell_sums.to_numpy())
    return total


def _bit_moments(fingerprints: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix of set bits, with an extra final bit that is always set."""
    bits = np.ones((len(fingerprints), BITS + 1))
    bits[:, :BITS] = fingerprints[:, None] >> np.arange(
        BITS, dtype=np.uint64
    ) & np.uint64(1)
    return bits.T @ bits


def _histograms(
    slices: Sequence[Sequence[int]], fingerprints: np.ndarray
) -> np.ndarray:
    values_by_slice = (_gather_bits(fingerprints, bit_slice) for bit_slice in slices)
    return np.array(
        [np.bincount(values, minlength=1 << _SLICE_BITS) for values in values_by_slice]
    )


def _histogram_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return the histogram's mass at each exact Hamming distance from each value."""
    table = np.pad(histogram[:, None], ((0, 0), (0, max_distance)))
    for bit in range(width):
        table[:, 1:] += table[np.arange(len(table)) ^ (1 << bit), :-1]
    return table


def _convolve_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Convolve row by row to get the distribution of the sum of two independent distances."""
    total = np.zeros_like(right)
    for shift in range(right.shape[1]):
        total[:, shift:] += left[:, [shift]] * right[:, : right.shape[1] - shift]
    return total


def _slice_bits(bits: Sequence[int]) -> list[list[int]]:
    return [
        bit_slice.tolist()
        for bit_slice in np.array_split(bits, ceil(len(bits) / _SLICE_BITS))
    ]


def _gather_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1).astype(np.intp) << shift
        for shift, bit in enumerate(bits)
    )


def _bit_mask(bits: Iterable[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
