"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.batches import row_udf
from yearbook.llm import corpus
from yearbook.llm.hamming import BITS, find_close_pairs
from yearbook.operators.graphs import find_connected_components
from yearbook.operators.skew import prepare_for_skew_join

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and its ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is labelled with its smallest id. Fingerprints are deduplicated before the search.

    Null or blank text has fingerprint zero, which is matched like any other. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the lexicographically greatest text.
    """
    fingerprint_col = row_udf(partial(simhash, shingle_words=shingle_words), "long")(
        "text"
    )
    fingerprints = corpus.utf8_texts_by_id(docs).select(
        "doc_id", fingerprint_col.alias("fingerprint")
    )
    fingerprints = corpus.stored(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = corpus.stored(nodes, "fingerprint-classes")
    pairs = find_close_pairs(nodes.select("fingerprint"), max_distance)
    edges = pairs.join(nodes, "fingerprint").join(
        nodes.toDF("lesser", "other"), "lesser"
    )
    components = nodes.join(find_connected_components(edges), "node", "left")
    labels = components.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    labelled_df = fingerprints.join(prepare_for_skew_join(labels), "fingerprint")
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a long, by bitwise majority vote over its XXH64 shingle hashes.

    Only ASCII letters are lower-cased. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
