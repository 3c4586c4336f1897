"""SimHash near-duplicate detection, using an inverted index on fingerprint bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. The index maps (position, byte) to a posting list of fingerprints. Pairs in the same list
are candidates, and those with at least ``8 - d`` matching bytes are verified by Hamming distance.

Two optimizations keep this linear without losing recall. A pair's n-th matching byte is among the
first ``n + d`` positions, so only those are indexed. And because a byte has few possible values,
an oversized posting list is replaced by its intersections with the lists of the next positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterfold.execution import materialize, get_shuffle_partitions
from rosterfold.functions.nested import alias_columns
from rosterfold.llm.batches import map_text_batches
from rosterfold.llm.documents import join_decisions, row_key, select_texts
from rosterfold.operators.identities import connected_components
from rosterfold.operators.skew import first_per_group, lookup_join

_FINGERPRINT_BYTES = 8
_SEED = 42
# Matches a chunk of whole words, small enough that its per-bit counts fit in a uint16.
_STRETCH = re.compile(rb".{1,65536}\S*", re.DOTALL)
_POSTINGS_PER_GROUP = 200_000
MAX_POSTING_LIST_SIZE = 512


def _shingles(text: bytes, shingle_size: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one chunk at a time, to avoid holding all its words in memory."""
    words, is_short = [], True
    for chunk in _STRETCH.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_size:
            yield map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
            words, is_short = words[len(words) - shingle_size + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces. A text with fewer than
    ``shingle_size`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    num_shingles = 0
    bit_counts = np.zeros(64, np.int64)
    for shingles in _shingles(text, shingle_size):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            fingerprint(text, shingle_size) for text in batch["text"].to_pylist()
        ]
        return {"key": batch["key"], "fingerprint": fingerprints}

    texts = select_texts(docs).select(row_key(), "text")
    return map_text_batches(
        texts,
        fingerprint_batch,
        "key struct<doc_id long, content long>, fingerprint long",
    )


def _split_posting_lists(postings: DataFrame, last_position: int) -> DataFrame:
    """Split posting lists by extending each key with one later byte, up to ``last_position``.

    The ``list`` id is a hash of the positions and bytes its members share. A hash collision only
    causes extra comparisons.
    """
    next_position = F.explode(F.sequence(F.col("position") + 1, F.lit(last_position)))
    exploded = postings.select("fingerprint", "list", next_position.alias("position"))
    byte = F.expr("shiftrightunsigned(fingerprint, 8 * position) & 255")
    return exploded.withColumn("list", F.xxhash64("list", "position", byte))


def build_inverted_index(
    unique_fingerprints: DataFrame, max_distance: int, longest_list: int
) -> DataFrame:
    """Build ``(list, fingerprint)`` postings so every pair within ``max_distance`` shares a list.

    A list exceeds ``longest_list`` only if its members already share ``8 - max_distance`` bytes,
    which bounds its size at ``256 ** max_distance``.
    """
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    postings = unique_fingerprints.select(
        "fingerprint", *alias_columns(list=F.lit(0), position=F.lit(-1))
    )
    finalized = []
    for shared_bytes in range(1, min_shared_bytes + 1):
        postings = _split_posting_lists(postings, shared_bytes - 1 + max_distance)
        if shared_bytes == min_shared_bytes:
            break
        oversized_lists = materialize(
            postings.groupBy("list").count().filter(F.col("count") > longest_list)
        )
        if oversized_lists.isEmpty():
            break
        with_counts = materialize(
            lookup_join(postings, oversized_lists, "list", ["fingerprint"])
        )
        finalized.append(with_counts.filter("count IS NULL"))
        postings = with_counts.filter("count IS NOT NULL")
    return reduce(
        DataFrame.union,
        (df.select("list", "fingerprint") for df in (*finalized, postings)),
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise; return the smallest node in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _link_within_lists(postings: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest of the near-duplicate pairs in a set of complete posting lists.

    Each fingerprint has at most one parent link.
    """
    postings = postings.sort_by("list")
    list_ids = postings["list"].to_numpy()
    fingerprints = postings["fingerprint"].to_numpy()
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))

    indices = np.arange(len(list_ids))
    remaining_in_list = np.searchsorted(list_ids, list_ids, side="right") - indices - 1
    for offset in count(1):
        indices = indices[remaining_in_list[indices] >= offset]
        if not len(indices):
            break
        differing_bits = fingerprints[indices] ^ fingerprints[indices + offset]
        shared_bytes = np.bitwise_count(
            (differing_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        distances = np.bitwise_count(differing_bits[candidates].view(np.uint64))
        matches = indices[candidates[distances <= max_distance]]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])

    children = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "child": unique_fingerprints[children],
            "parent": unique_fingerprints[roots[children]],
        }
    )


def link_fingerprints(
    unique_fingerprints: DataFrame,
    max_distance: int,
    longest_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Map each non-root fingerprint to its ``root``, the smallest in its connected component.

    ``unique_fingerprints`` must be materialized.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "fingerprints are sure to share a byte only at distances from 0 to 7"
        )
    postings = build_inverted_index(unique_fingerprints, max_distance, longest_list)
    num_groups = max(
        get_shuffle_partitions(unique_fingerprints.sparkSession),
        postings.count() // _POSTINGS_PER_GROUP,
    )
    grouped = postings.withColumn("group", F.pmod("list", F.lit(num_groups))).groupBy(
        "group"
    )
    links = grouped.applyInArrow(
        lambda group: _link_within_lists(group, max_distance), "child long, parent long"
    )
    return connected_components(links).toDF("fingerprint", "root")


def _with_component_keys(
    docs: DataFrame, shingle_size: int, max_distance: int, longest_list: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the ``first`` key of its component."""
    rows = materialize(_compute_fingerprints(docs, shingle_size))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    unique_fingerprints = rows.groupBy("fingerprint").agg(
        *alias_columns(rank=F.min(sort_key), copies=F.count("*"))
    )
    unique_fingerprints = materialize(unique_fingerprints)

    roots = link_fingerprints(unique_fingerprints, max_distance, longest_list)
    components = roots.union(roots.select("root", "root").distinct())
    # Most rows are singleton components, so exclude them from the aggregation below.
    duplicates = unique_fingerprints.join(components, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    first_keys = duplicates.groupBy("root").agg(F.min("rank")["key"].alias("first"))
    component_keys = lookup_join(
        duplicates, first_keys, "root", ["fingerprint"]
    ).select("fingerprint", "first")
    rows = lookup_join(rows, materialize(component_keys), "fingerprint", ["key"])
    return rows.withColumn("first", F.coalesce("first", "key"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    longest_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    connected component is identified by its smallest ``doc_id``. Fingerprints are deduplicated
    before the search. ``longest_list`` trades passes against comparisons and does not affect the
    result.

    Null, empty and blank texts have fingerprint 0, which is linked like any other. Duplicate rows
    each produce an output row. A component's id is null only if all of its ids are null. Other
    columns are ignored, and empty input returns no rows.
    """
    rows = _with_component_keys(docs, shingle_size, max_distance, longest_list)
    return rows.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    longest_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Keep one copy of the full row that identifies each ``find_near_duplicates`` component."""
    rows = _with_component_keys(docs, shingle_size, max_distance, longest_list)
    canonical_keys = materialize(rows.filter("key = first").select("key").distinct())
    canonical_rows = join_decisions(docs, row_key(), canonical_keys, "left_semi")
    return first_per_group(canonical_rows, ["key"], ["key"]).select("row.*")
