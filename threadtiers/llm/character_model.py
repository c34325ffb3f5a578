"""A character-level language model of a corpus, using interpolated within-word 4-grams."""

from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadtiers.llm.batches import count_cells
from threadtiers.llm.corpus import text_or_empty
from threadtiers.llm.words import normalise_texts, concat_utf8

# The alphabet: a word boundary, a-z, one symbol for all digits and one for all other letters.
GAP, DIGIT, OTHER_LETTER = 0, 27, 28
SYMBOL_BITS, ORDER = 5, 4
CONTEXT_MASK = (1 << SYMBOL_BITS * (ORDER - 1)) - 1

_ASCII_SYMBOLS = {c: i for i, c in enumerate(ascii_lowercase, 1)} | dict.fromkeys(
    digits, DIGIT
)
_BYTE_SYMBOLS = bytes(
    [_ASCII_SYMBOLS.get(chr(b), GAP) for b in range(128)] + [OTHER_LETTER] * 128
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class CharacterModel:
    """``costs[context << SYMBOL_BITS | symbol]`` is the negative log probability of the symbol.

    The context is the three preceding symbols, padded with ``GAP`` at the start of a word.
    """

    costs: np.ndarray


def encode_symbol(character: str) -> int:
    """Return the symbol id of a lower-case character."""
    return _ASCII_SYMBOLS.get(character, OTHER_LETTER if character.isalnum() else GAP)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Count the 4-grams of all texts, and smooth them by Witten-Bell interpolation."""
    alphabet_size = 1 << SYMBOL_BITS
    counts = count_cells(
        docs.select(text_or_empty()),
        lambda batch: encode_ngrams(batch["text"]),
        alphabet_size**ORDER,
    )
    counts = counts.reshape((alphabet_size,) * ORDER)
    probabilities = np.full(alphabet_size, 1 / alphabet_size)
    for num_marginalised_axes in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_marginalised_axes)))
        distinct_successors = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        probabilities = (ngram_counts + distinct_successors * probabilities) / (
            context_counts + distinct_successors
        )
    return CharacterModel(-np.log(probabilities).astype(np.float32).ravel())


def encode_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the bit-packed n-gram ending at each word symbol and each trailing word boundary."""
    symbol_bytes = concat_utf8(normalise_texts(texts))[0].translate(
        _BYTE_SYMBOLS, _CONTINUATION_BYTES
    )
    symbols = np.frombuffer(bytes(ORDER - 1) + symbol_bytes, np.uint8)
    codes = symbols[ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, ORDER):
        lagged_symbols = symbols[ORDER - 1 - lag : -lag] * in_word
        codes |= lagged_symbols.astype(np.int32) << SYMBOL_BITS * lag
        in_word = lagged_symbols != GAP
    return codes[codes != 0]
