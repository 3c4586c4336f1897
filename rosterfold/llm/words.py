"""Batch word tokenization, dictionary-encoded so that each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Iterable
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from rosterfold.llm.batches import pack_binary, unpack_binary
from rosterfold.llm.documents import ASCII_WHITESPACE

_BLANK, _MARK, _LETTER = range(3)
_KIND_OF_BYTE = bytes(
    (
        _BLANK
        if chr(byte) in ASCII_WHITESPACE
        else _MARK if chr(byte) in punctuation else _LETTER
    )
    for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    ``spellings`` is the vocabulary, ``places`` holds each word's index into it, and ``bounds``
    holds each text's offsets into ``places``.
    """

    spellings: list[str]
    places: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.BinaryArray) -> TokenizedTexts:
    """Split texts into case-folded runs of ASCII punctuation or other non-whitespace characters."""
    data, text_offsets = unpack_binary(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_word_start[text_offsets] = True
    is_word_byte = byte_classes != _BLANK
    is_word_start = is_word_start[:-1] & is_word_byte

    word_bytes = data[is_word_byte]
    words = pack_binary(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        [word.decode(errors="replace").casefold() for word in vocabulary],
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, map(str.encode, strings)), np.uint64).view(
        np.int64
    )


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)
