"""Token ids from a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import os
from array import array
from itertools import pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rosterfold.llm.batches import pack_binary, unpack_binary

_SPACE, _NEWLINE = b" \n"
_LETTERS = list(ascii_letters.encode())
_MARKS = list(punctuation.encode())
# The bytes that begin a letter, less those with which some white space begins in UTF-8.
_WORD_START_BYTES = _LETTERS + [
    byte for byte in range(0xC3, 256) if byte not in b"\xe1\xe2\xe3"
]
_NEVER, _AFTER_A_MARK, _BEFORE_A_WORD, _ALWAYS = range(4)
_WORDS_PER_CALL = 4096
# The words and ids that a worker keeps between batches. Others are simply encoded again.
_REMEMBERED_BYTES = 32 * 1024**2


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether letters, punctuation and white space are split apart first, as in byte-level BPE."""
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _sure_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """For every two bytes, when a text may be cut between them without changing its ids."""
    cuts = np.full((256, 256), _NEVER, np.uint8)
    if _splits_on_word_boundaries(tokenizer):
        cuts[:, _SPACE] = _BEFORE_A_WORD
        cuts[np.ix_(_LETTERS, _MARKS)] = _ALWAYS
        cuts[np.ix_(_LETTERS + _MARKS, [_SPACE, _NEWLINE])] = _ALWAYS
        cuts[_NEWLINE, _WORD_START_BYTES] = _AFTER_A_MARK
    for token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(token.content.encode()):
            cuts[pair] = _NEVER
    return cuts


class Encoder:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words of a corpus are repeats, so texts are cut where the tokenizer itself is sure to cut
    them, and only unseen words are handed to it. A tokenizer without such places gets whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())
        self._sure_cuts = _sure_cuts(self._tokenizer)

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts in one array, and the bounds of each text in it."""
        data, text_bounds = unpack_binary(texts)
        rules = np.full(len(data) + 1, _NEVER, np.uint8)
        rules[1:-1] = self._sure_cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_cut = rules == _ALWAYS
        for rule, step, allowed in (
            (_AFTER_A_MARK, -2, _MARKS),
            (_BEFORE_A_WORD, 1, _WORD_START_BYTES),
        ):
            places = np.flatnonzero(rules == rule)
            is_cut[places] = np.isin(data.take(places + step, mode="clip"), allowed)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)

        places = self._learn(pack_binary(data, cuts))
        ids, word_bounds = unpack_binary(self._ids.take(places), np.uint32)
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words turn up early, so the older ones are those worth keeping.
            older = np.arange(len(self._words) * 3 // 4)
            self._words, self._ids = self._words.take(older), self._ids.take(older)
        return ids, word_bounds[np.searchsorted(cuts, text_bounds)]

    def _learn(self, words: pa.BinaryArray) -> pa.Array:
        """Encode the words that are not remembered, and give each word's place among those."""
        # A task has one core, and the tokenizer would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        known = len(self._words)
        listed = pa.concat_arrays([self._words, words]).dictionary_encode()
        unseen = listed.dictionary[known:].to_numpy(zero_copy_only=False)
        encoded = []
        for some in np.array_split(unseen, 1 + len(unseen) // _WORDS_PER_CALL):
            strings = [word.decode(errors="replace") for word in some]
            results = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded += (array("I", result.ids).tobytes() for result in results)
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.binary())])
        self._words = listed.dictionary
        return listed.indices[known:]
