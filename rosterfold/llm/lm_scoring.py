"""Score documents by the cross-entropy difference of two n-gram language models.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). One model
is trained on a target corpus and one on all documents, with the same vocabulary, order and smoothing.

N-gram counts are exact and unpruned, so they grow with the corpus and are never collected on one
node. Each block of documents hash-partitions its distinct n-grams into buckets. Each bucket
aggregates the counts from all blocks and returns the totals, which the block uses to score its
documents. Even the most frequent n-gram is therefore sent only once per block.

The vocabulary also grows with the corpus, so only frequent words are broadcast. Before building its
n-grams, a block looks up the ids and counts of its remaining words in the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import (
    materialize,
    materialized,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
)
from rosterfold.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    map_text_batches,
    pack_binary,
    expand_run_lengths,
    unpack_binary,
)
from rosterfold.llm.documents import select_texts
from rosterfold.llm.words import hash_strings, find_sorted_indices, split_words

# Id 0 is unused so that keys for n-grams of different orders never collide.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_BLOCK_BYTES = BATCH_BYTES
_NGRAMS_PER_BUCKET = 1_500_000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MODELS = "target", "background"
_MIN_COUNT = 2
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double"
)


class Vocabulary(NamedTuple):
    """The broadcast portion of the vocabulary shared by both models."""

    # Sorted hashes of the frequent words, and their ids. More frequent words have lower ids.
    frequent: np.ndarray
    ids: np.ndarray
    # One (id, target count, background count) row per id, up to the last frequent word.
    entries: np.ndarray
    # Total token count for each model.
    totals: tuple[int, int]
    # Number of distinct tokens in the vocabulary, including rare words.
    size: int
    id_bits: int

    def key_type(self, order: int) -> np.dtype:
        """Return a dtype that fits an n-gram's ids: one int64, or the raw bytes of several."""
        num_ints = -(-order // (63 // self.id_bits))
        return np.dtype(np.int64 if num_ints == 1 else f"V{8 * num_ints}")


def _count_words(batch: pa.RecordBatch) -> dict:
    """Count words by hash. A null word represents the boundary token that ends each text."""
    words = split_words(batch["text"])
    counts = np.append(np.bincount(words.places), len(batch))
    hashes = pa.concat_arrays(
        [pa.array(hash_strings(words.spellings)), pa.nulls(1, pa.int64())]
    )
    return {"word": hashes, "count": counts}


def _aggregate_word_counts(corpora: dict[str, DataFrame]) -> DataFrame:
    target, background = (
        map_text_batches(texts, _count_words, "word long, count long").toDF(
            "word", name
        )
        for name, texts in corpora.items()
    )
    return materialize(
        target.unionByName(background, True)
        .groupBy("word")
        .agg(*_model_count_aggregates())
    )


def _model_count_aggregates() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _MODELS]


def _split_vocabulary(
    counts: DataFrame, totals: tuple[int, int], min_share: float, num_buckets: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary to broadcast, and the rare words with their counts and buckets."""

    def meets_threshold(share: float) -> Column:
        in_target, in_background = (
            F.col(n) >= max(_MIN_COUNT, share * t) for n, t in zip(_MODELS, totals)
        )
        return in_target | in_background

    words = counts.dropna()
    frequent = words.filter(meets_threshold(min_share)).toArrow()
    frequent = frequent.sort_by([("background", "descending"), ("word", "ascending")])
    rare = words.filter(meets_threshold(0) & ~meets_threshold(min_share))
    rare = rare.withColumn("bucket", F.pmod("word", F.lit(num_buckets)))
    bucket_stats = (
        rare.groupBy("bucket").count().agg(F.sum("count"), F.max("count")).first()
    )
    num_rare, max_bucket_size = (size or 0 for size in bucket_stats)

    entries = np.zeros((_FIRST_WORD + len(frequent), 3), np.int64)
    entries[:, 0] = np.arange(len(entries))
    entries[_BOUNDARY, 1:] = (
        counts.filter("word IS NULL").agg(*_model_count_aggregates()).first()
    )
    entries[_UNKNOWN, 1:] = (
        words.filter(~meets_threshold(0)).agg(*_model_count_aggregates()).first()
    )
    entries[_FIRST_WORD:, 1:] = np.column_stack(
        [frequent[name].to_numpy() for name in _MODELS]
    )
    size = len(entries) - 1 + num_rare
    id_bits = (len(entries) + max_bucket_size * num_buckets).bit_length()
    hashes, ranks = np.unique(frequent["word"].to_numpy(), return_index=True)
    return Vocabulary(hashes, _FIRST_WORD + ranks, entries, totals, size, id_bits), rare


def _encode(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary], num_buckets: int
) -> DataFrame:
    """Encode each block of documents as one row, with all its tokens in one compressed value.

    Frequent words are encoded by id. The remaining words get the subsequent codes, in the order of
    the ``words`` column, which holds their hashes sorted by bucket.
    """

    def encode_block(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        hashes = hash_strings(words.spellings)
        vocab_indices = find_sorted_indices(vocabulary.value.frequent, hashes)
        lookup_hashes, inverse = np.unique(
            hashes[vocab_indices < 0], return_inverse=True
        )
        bucket_order = np.argsort(lookup_hashes % num_buckets, kind="stable")
        codes = np.empty(len(hashes), np.int32)
        codes[vocab_indices >= 0] = vocabulary.value.ids[
            vocab_indices[vocab_indices >= 0]
        ]
        codes[vocab_indices < 0] = (
            len(vocabulary.value.entries) + np.argsort(bucket_order)[inverse]
        )
        tokens = np.insert(codes[words.places], words.bounds[1:], _BOUNDARY)
        planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
        return {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "lengths": [np.diff(words.bounds) + 1],
            "tokens": [pa.compress(planes, "zstd", asbytes=True)],
            "words": [lookup_hashes[bucket_order].tobytes()],
        }

    schema = "doc_ids array<long>, lengths array<long>, tokens binary, words binary"
    return map_text_batches(texts, encode_block, schema, _BLOCK_BYTES)


def _look_up_words(
    blocks: DataFrame, rare: DataFrame, vocabulary: Vocabulary, num_buckets: int
) -> DataFrame:
    """Replace each hash in the blocks' ``words`` column with the word's id and per-model counts."""
    first_id = len(vocabulary.entries)
    unknown_entry = vocabulary.entries[_UNKNOWN]

    def build_requests(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.int64)
                bucket_ids, sizes = np.unique(words % num_buckets, return_counts=True)
                columns = (
                    bucket_ids,
                    np.full(len(bucket_ids), row["block"]),
                    pack_binary(words, lengths_to_offsets(sizes)),
                )
                yield pa.record_batch(list(columns), ["bucket", "block", "words"])

    def look_up_entries(requests, bucket_vocab):
        bucket_vocab = bucket_vocab.sort_by("word")
        ids = (
            first_id
            + np.arange(len(bucket_vocab)) * num_buckets
            + bucket_vocab["bucket"].to_numpy()
        )
        entries = np.column_stack(
            [ids, *(bucket_vocab[name].to_numpy() for name in _MODELS)]
        )
        words, offsets = unpack_binary(requests["words"], np.int64)
        matches = np.vstack([entries, unknown_entry])[
            find_sorted_indices(bucket_vocab["word"].to_numpy(), words)
        ]
        request_keys = requests.select(["block", "bucket"])
        return request_keys.append_column(
            "entries", pack_binary(matches.ravel(), 3 * offsets)
        )

    def attach_entries(block, responses):
        entries = b"".join(responses.sort_by("bucket")["entries"].to_pylist())
        return block.set_column(
            block.column_names.index("words"), "words", pa.array([entries])
        )

    requests = blocks.select("block", "words").mapInArrow(
        build_requests, "bucket long, block long, words binary"
    )
    by_bucket = requests.groupBy("bucket").cogroup(rare.groupBy("bucket"))
    responses = by_bucket.applyInArrow(
        look_up_entries, "block long, bucket long, entries binary"
    )
    by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return by_block.applyInArrow(attach_entries, blocks.schema)


class _Block:
    """A block's tokens after vocabulary lookup, and the n-grams (n >= 2) ending at each token."""

    def __init__(self, row: dict, vocabulary: Vocabulary, order: int):
        self._row, self._vocabulary = row, vocabulary
        lengths = np.array(row["lengths"])
        planes = np.frombuffer(
            pa.decompress(row["tokens"], 4 * lengths.sum(), "zstd"), np.uint8
        )
        self._tokens = planes.reshape(4, -1).T.ravel().view(np.int32)
        self._firsts = lengths_to_offsets(lengths)[:-1]
        lookup_entries = np.frombuffer(row["words"], np.int64).reshape(-1, 3)
        ids, *self._unigrams = np.vstack([vocabulary.entries, lookup_entries]).T

        _, positions = expand_run_lengths(lengths)
        ids = ids[self._tokens]
        key_type = vocabulary.key_type(order)
        keys = np.zeros((order - 1, len(ids), key_type.itemsize // 8), np.int64)
        keys[..., 0] = ids
        for lag in range(1, order):
            lagged_ids = np.where(positions >= lag, np.roll(ids, lag), _BOUNDARY)
            int_index, slot = divmod(lag, 63 // vocabulary.id_bits)
            keys[lag - 1 :, :, int_index] += lagged_ids << (slot * vocabulary.id_bits)
        self._keys = keys.view(key_type)[..., 0]

    def requests(self, num_buckets: int) -> pa.RecordBatch:
        """Build one request row per bucket, with its distinct n-grams and their counts in this block."""
        keys, counts = np.unique(self._keys, return_counts=True)
        bucket_order, bucket_ids = _partition_keys(keys, num_buckets)
        bucket_ids, sizes = np.unique(bucket_ids, return_counts=True)
        columns = {
            "bucket": bucket_ids,
            "block": np.full(len(bucket_ids), self._row["block"]),
            "is_target": np.full(len(bucket_ids), self._row["is_target"]),
            "keys": _pack_byte_planes(keys[bucket_order], sizes),
            "counts": _pack_byte_planes(counts[bucket_order].astype(np.int32), sizes),
        }
        return pa.RecordBatch.from_pydict(columns)

    def scores(self, responses: pa.Table, num_buckets: int, prior: float) -> pa.Table:
        """Compute each document's losses from the buckets' responses to ``requests``."""
        keys, inverse = np.unique(self._keys, return_inverse=True)
        bucket_order, _ = _partition_keys(keys, num_buckets)
        responses = responses.sort_by("bucket")
        columns = {
            "doc_id": pa.array(self._row["doc_ids"], pa.int64()),
            "n_tokens": self._row["lengths"],
        }
        for model_index, name in enumerate(_MODELS):
            totals = np.empty(len(keys), np.int64)
            totals[bucket_order], _ = _unpack_byte_planes(responses[name], np.int64)
            held_out = int(name == "background")
            columns[f"{name}_loss"] = self._losses(
                model_index, totals[inverse], prior, held_out
            )
        return pa.table(columns)

    def _losses(
        self, model_index: int, ngram_counts: np.ndarray, prior: float, held_out: int
    ) -> np.ndarray:
        """Return mean bits per token. Context counts are the previous token's (n-1)-gram counts."""
        unigrams = self._unigrams[model_index]
        total = self._vocabulary.totals[model_index]
        lower_order_counts = unigrams[self._tokens]
        probs = (lower_order_counts - held_out + 1) / (
            total - held_out + self._vocabulary.size
        )
        for counts in ngram_counts:
            context_counts = np.roll(lower_order_counts, 1).astype(np.float64)
            context_counts[self._firsts] = unigrams[_BOUNDARY]
            probs = (counts - held_out + prior * probs) / (
                context_counts - held_out + prior
            )
            lower_order_counts = counts
        return np.add.reduceat(-np.log2(probs), self._firsts) / self._row["lengths"]


def _partition_keys(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition keys. Return the indices that sort them by bucket, and each key's bucket."""
    hashes = np.zeros(len(keys), np.uint64)
    for key_part in keys.view(np.uint64).reshape(len(keys), -1).T:
        hashes = ((hashes + key_part) * _GOLDEN_RATIO) >> np.uint64(32)
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    return np.argsort(bucket_ids, kind="stable"), bucket_ids.astype(np.int64)


def _byte_plane_indices(row_sizes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the packed-buffer indices of every value's first byte, then its second, and so on."""
    strides = np.repeat(row_sizes, row_sizes)
    indices = np.arange(len(strides)) + np.repeat(
        lengths_to_offsets(row_sizes)[:-1] * (width - 1), row_sizes
    )
    for _ in range(width):
        yield indices
        indices = indices + strides


def _pack_byte_planes(values: np.ndarray, row_sizes: np.ndarray) -> pa.BinaryArray:
    """Pack rows of ``row_sizes`` values as byte planes, which compress well in the shuffle."""
    data = np.empty(values.nbytes, np.uint8)
    width = values.itemsize
    for byte, indices in enumerate(_byte_plane_indices(row_sizes, width)):
        data[indices] = values.view(np.uint8)[byte::width]
    return pack_binary(data, width * lengths_to_offsets(row_sizes))


def _unpack_byte_planes(
    column: pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_pack_byte_planes``, returning the column's flattened values and its row sizes."""
    (data, offsets), width = unpack_binary(column), np.dtype(dtype).itemsize
    values = np.empty_like(data)
    row_sizes = np.diff(offsets) // width
    for byte, indices in enumerate(_byte_plane_indices(row_sizes, width)):
        values[byte::width] = data[indices]
    return values.view(dtype), row_sizes


def _look_up_ngram_counts(requests: pa.Table, key_type: np.dtype) -> pa.Table:
    """Sum one bucket's n-gram counts and return both totals for each background block's n-grams."""
    keys, sizes = _unpack_byte_planes(requests["keys"], key_type)
    counts, _ = _unpack_byte_planes(requests["counts"], np.int32)
    is_background = ~requests["is_target"].to_numpy()
    background_mask = np.repeat(is_background, sizes)
    _, ngram_ids = np.unique(keys, return_inverse=True)
    responses = requests.select(["block", "bucket"]).filter(is_background)
    for name, mask in zip(_MODELS, (~background_mask, background_mask)):
        totals = np.bincount(ngram_ids, counts * mask).astype(np.int64)[
            ngram_ids[background_mask]
        ]
        responses = responses.append_column(
            name, _pack_byte_planes(totals, sizes[is_background])
        )
    return responses


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    min_share: float = 1e-6,
    prior: float = 100.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, both losses (bits per token) and their difference.

    The ``score`` is ``target_loss - background_loss``. A lower score means a document is closer to
    ``target`` and further from the overall corpus. Tokens are words, runs of punctuation, and an
    end-of-text token. The vocabulary contains every token that occurs at least twice in either
    corpus, with no size limit; the rest map to a single unknown token. Each order is smoothed with
    ``prior`` pseudo-counts from the next lower order, and unigrams use add-one smoothing. The
    background model scores each token with leave-one-out counts.

    ``min_share`` does not affect scores. Words with at least that relative frequency in either
    corpus (at most ``2 / min_share`` words) are broadcast instead of being looked up.

    A null or empty text consists of only the end-of-text token. Duplicate rows are each counted and
    scored, with or without an id. Other columns are ignored. An empty ``target`` produces a uniform
    model, and empty ``docs`` produce no rows.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    spark = docs.sparkSession
    corpora = {"target": select_texts(target), "background": select_texts(docs)}
    counts = _aggregate_word_counts(corpora)
    totals = tuple(counts.agg(*_model_count_aggregates()).first())
    num_buckets = max(
        4 * get_shuffle_partitions(spark),
        (order - 1) * sum(totals) // _NGRAMS_PER_BUCKET,
    )
    vocabulary, rare = _split_vocabulary(counts, totals, min_share, num_buckets)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    key_type = vocabulary.key_type(order)

    target_blocks, background_blocks = (
        _encode(texts, broadcast_vocab, num_buckets).withColumn(
            "is_target", F.lit(name == "target")
        )
        for name, texts in corpora.items()
    )
    blocks = background_blocks.union(target_blocks).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with materialized(blocks, large_rows=True) as encoded, eager_shuffle_cleanup(spark):
        blocks = materialize(
            _look_up_words(encoded, rare, vocabulary, num_buckets), large_rows=True
        )

    def build_requests(batches):
        for batch in batches:
            for row in batch.to_struct_array():
                yield _Block(row.as_py(), broadcast_vocab.value, order).requests(
                    num_buckets
                )

    def score_block(block, responses):
        return _Block(block.to_pylist()[0], broadcast_vocab.value, order).scores(
            responses, num_buckets, prior
        )

    requests = blocks.mapInArrow(
        build_requests,
        "bucket long, block long, is_target boolean, keys binary, counts binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        lambda bucket_requests: _look_up_ngram_counts(bucket_requests, key_type),
        "block long, bucket long, target binary, background binary",
    )
    by_block = (
        blocks.filter("NOT is_target")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    scores = by_block.applyInArrow(score_block, _SCORES_SCHEMA)
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))
