"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadtiers.llm.batches import sizes_to_offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 24 << 20

# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(
    c for c in map(chr, (*range(0x80), *range(0xC0, 0x100))) if c.isalpha()
)
_PUNCTUATION = ".,!?:;#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Encodes texts to the tokenizer's ids without special tokens, with two optional fast paths.

    If the tokenizer discards whitespace, words are encoded independently, so each distinct word is
    encoded once and stored in a bounded cache. If the normaliser and pre-tokenizer, which take 90%
    of the time, only map a plain word character by character and split off its punctuation, such
    words are passed directly to the model. Each fast path is enabled only if it matches the
    tokenizer's output on a probe string.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._spellings = {ord(letter): self._respelled(letter) for letter in _LETTERS}
        self._forget()

        self.by_words = self._reproduces(
            self._encode_whole, " It's  a\ttest,\n\nof 12\r\nx\vy\f. "
        )
        probe = " ".join(
            [
                _LETTERS,
                *_LETTERS,
                f"All{_PUNCTUATION}",
                *(f"tHe{mark}" for mark in _PUNCTUATION),
            ]
        )
        use_fast_path = self._reproduces(self._encode_plain, probe)
        self._encode_word = self._encode_plain if use_fast_path else self._encode_whole

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if not self.by_words:
            ids = pa.array(map(self._encode_whole, texts.to_pylist()), _TOKEN_IDS_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        token_counts = ids.value_lengths().to_numpy()
        return (
            ids.values.to_numpy(),
            sizes_to_offsets(token_counts)[words.offsets.to_numpy()],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Look up cached words in the batch so that the hash table is built on the smaller side.
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._encode_word, new_words.to_pylist()),
            _TOKEN_IDS_TYPE,
            size=len(new_words),
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, new_ids]),
        )
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_plain(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._encode_whole(word)
        tokens = self._model.tokenize(match[1].translate(self._spellings))
        if match[2]:
            tokens += self._model.tokenize(match[2])
        return [token.id for token in tokens]

    def _respelled(self, text: str) -> str:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is not None:
            text = "".join(
                part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    def _reproduces(self, encode_word: Callable[[str], list[int]], probe: str) -> bool:
        return self._encode_whole(probe) == [
            i for word in probe.split() for i in encode_word(word)
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a cached encoder shared by all tasks in a worker process."""
    return Encoder(definition)
