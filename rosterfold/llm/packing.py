"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) treats pieces
of equal length as interchangeable, so it can run on their counts. The plan size depends only on the
sequence length, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import create_local_df, materialize
from rosterfold.functions.nested import alias_columns
from rosterfold.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    pack_binary,
    expand_run_lengths,
)
from rosterfold.llm.documents import select_texts, flatten_row
from rosterfold.llm.prefix_sums import with_rank
from rosterfold.llm.tokenizing import Encoder


class SlotRange(NamedTuple):
    """Slots for pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    The first piece holds the remainder and the others are full. Each has its ``doc_id``, its index
    ``piece``, its ``start`` in the document, its ``length``, its ``ids`` as little-endian unsigned
    32-bit integers, and their checksum ``ids_crc32``. Executors do not need the tokenizer file.

    A null or empty text produces the single token ``eos_id``. Every row produces its own pieces,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def split_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        num_extra_pieces, remainder = np.divmod(np.diff(offsets), capacity)
        row_indices, piece_indices = expand_run_lengths(num_extra_pieces + 1)
        end = remainder[row_indices] + 1 + piece_indices * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": end - length,
            "length": length,
            "ids": pack_binary(ids, lengths_to_offsets(length)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(select_texts(docs), split_batch, schema).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute best-fit decreasing slot assignments from a histogram of piece lengths.

    Consecutive sequences with the same layout are filled together as one run. Each length adds at
    most two runs, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the
    plan has fewer than ``(2 * capacity) ** 1.5`` entries regardless of the number of pieces.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold between 1 and {capacity} tokens")
    # Sorted runs of (free space, first sequence, sequence count). The last holds the unused sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_filled = min(num_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_filled * per_sequence
            insort(
                runs, (free_space - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced. Other columns, such as ``ids``, are optional
    and are passed through. Pieces of equal length are assigned slots in a deterministic order,
    duplicate pieces each get a slot, and empty input produces no rows.
    """
    pieces = materialize(pieces, large_rows=True)
    histogram = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{field} long" for field in SlotRange._fields)
    plan = create_local_df(
        pieces.sparkSession, plan_best_fit(histogram, capacity), schema
    )

    key_columns = ["doc_id", "piece", "ids_crc32"]
    rows = pieces.select(F.struct("*").alias("row"), "length", *key_columns)
    ranked = with_rank(rows, "rank", F.col("length"), key_columns)
    slots = ranked.join(F.broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    return flatten_row(slots, sequence_id=sequence_id, offset=offset)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        *alias_columns(
            ids=ids, doc_ids=F.col("pieces.doc_id"), offsets=F.col("pieces.offset")
        ),
    )
