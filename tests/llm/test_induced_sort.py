from __future__ import annotations

import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text
from yearbook.llm.induced_sort import descending_suffixes
from yearbook.llm.spill import RankQueue, SpillAllocator

repetitive_chunks = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"]), max_size=80
)
memory_sizes = st.sampled_from([2, 5, 16, 60, 10_000])


@settings(max_examples=300, deadline=None)
@given(
    st.binary(max_size=60) | repetitive_chunks.map(b"".join),
    st.integers(1, 3),
    memory_sizes,
)
def test_suffix_array_and_lcp_match_naive_sort(pattern, repeats, memory_items):
    text = pattern * repeats
    runs = descending_suffixes(
        np.frombuffer(text, np.uint8), 256, SpillAllocator(memory_items)
    )
    actual = [pair for run in runs for pair in zip(*run, strict=True)]
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    adjacent_pairs = pairwise([len(text), *suffix_array])
    assert actual == [
        (b, len(commonprefix([text[a:], text[b:]]))) for a, b in adjacent_pairs
    ]


def test_peak_memory_does_not_scale_with_input_size():
    def measure_peak_memory(num_words: int) -> int:
        text = np.frombuffer(generate_text(1, num_words).encode(), np.uint8)
        tracemalloc.start()
        suffix_count = sum(
            len(starts)
            for starts, _ in descending_suffixes(text, 256, SpillAllocator(4096))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert suffix_count == len(text)
        return peak_bytes

    assert measure_peak_memory(100_000) < 1.5 * measure_peak_memory(12_000)


def test_queue_returns_spilled_pairs_in_rank_order():
    queue = RankQueue(50, np.int32, SpillAllocator(8))
    for ranks in np.array_split(np.random.default_rng(0).permutation(50), 7):
        queue.push(ranks, 10 * ranks, -ranks)
    popped = []
    while queue:
        popped += zip(*queue.pop()[1:], strict=True)
    assert popped == [(10 * rank, -rank) for rank in range(50)]


def test_queue_raises_on_missing_rank():
    queue = RankQueue(4, np.int32, SpillAllocator(8))
    queue.push(*np.tile([0, 1, 3], (3, 1)))
    assert queue.pop()[1].tolist() == [0, 1]
    with pytest.raises(LookupError):
        queue.pop()
