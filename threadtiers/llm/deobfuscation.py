"""Restore words obfuscated by leetspeak, spacing or repetition with a noisy channel model.

Each glyph (one character, or several that form a letter) may decode to itself, to a letter that it
resembles, or to nothing. These candidates form a lattice. Viterbi decoding finds the path that
minimises the channel cost plus the language model cost of the decoded characters.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadtiers.llm.batches import Columns, map_batches
from threadtiers.llm.character_model import (
    CONTEXT_MASK,
    GAP,
    SYMBOL_BITS,
    CharacterModel,
    encode_symbol,
)
from threadtiers.llm.corpus import document_id, text_or_empty
from threadtiers.llm.words import concat_utf8

# Digits and symbols, mapped to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "*": "aeiou",
}
# Symbol sequences that resemble a single letter.
MULTI_CHAR_LOOKALIKES = {
    "/\\": "a",
    "|)": "d",
    "|-|": "h",
    "|<": "k",
    "|_": "l",
    "|\\/|": "m",
    "/\\/\\": "m",
    "|\\|": "n",
    "()": "o",
    "[]": "o",
    "|_|": "u",
    "\\/": "v",
    "\\/\\/": "w",
    "><": "x",
}
# Homoglyphs of Latin letters: Cyrillic first, then Greek.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "α": "a",
    "ι": "i",
    "ν": "v",
    "ο": "o",
    "ρ": "p",
    "υ": "u",
}
# Characters inserted between letters to space out a word; the last three are invisible.
SEPARATORS = " .,/-_*~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"

# Channel costs, as negative log probabilities.
_LOOKALIKE_COST = 1.5
# Symbols at a word boundary are usually punctuation.
_EDGE_LOOKALIKE_COST = 4.0
_INNER_PUNCTUATION_COST = 6.0
_SEPARATOR_COST = 0.3
# An isolated separator inside a token usually joins two words.
_ISOLATED_SEPARATOR_COST = 6.0
_REPEAT_COST = 0.3
_DOUBLING_COST = 5.0

_LOOKALIKE_CHARS = re.escape("".join(LOOKALIKES))
_SEPARATOR_PATTERN = f"[{re.escape(SEPARATORS[1:])} ]"
_SPELLED_OUT_RE = re.compile(
    rf"(?<![^\W_])(?:(?:[^\W_]|[{_LOOKALIKE_CHARS}]){_SEPARATOR_PATTERN}{{1,3}}+){{2,}}.(?![^\W_])"
)
_MULTI_CHAR_PATTERN = "|".join(
    map(re.escape, sorted(MULTI_CHAR_LOOKALIKES, key=len, reverse=True))
)
_GLYPH_RE = re.compile(f"{_MULTI_CHAR_PATTERN}|.", re.DOTALL)
_MIXED_SCRIPTS_RE = re.compile("[a-z]{0}|{0}[a-z]".format(f"[{''.join(HOMOGLYPHS)}]"))
_SUBSTITUTIONS = LOOKALIKES | MULTI_CHAR_LOOKALIKES
_MIXED_SCRIPT_SUBSTITUTIONS = _SUBSTITUTIONS | HOMOGLYPHS
# A token that matches none of these and has no doubled character has a single-path lattice.
_AMBIGUOUS_PATTERN = "|".join(
    [
        f"[{_LOOKALIKE_CHARS}]",
        f".{_SEPARATOR_PATTERN}.",
        f"[{SEPARATORS[-3:]}]",
        _MULTI_CHAR_PATTERN,
        _MIXED_SCRIPTS_RE.pattern,
    ]
)
_SINGLE_CHAR_PATTERN = rf"^(?:[\pL{_LOOKALIKE_CHARS}][.,!?]*|{_SEPARATOR_PATTERN})$"
# Matches from a token's first alphanumeric character to its last.
_TOKEN_CORE_RE = re.compile(r"[^\W_](?:.*[^\W_])?")
_MIN_SPELLED_OUT = 3
_MAX_CACHED_TOKENS = 200_000
_MAX_CACHED_TOKEN_LENGTH = 40

# (decoded text or "" for a deletion, its encoded symbol, channel cost)
DecodeCandidate = tuple[str, int, float]


class Tokens(NamedTuple):
    """A batch's dictionary-encoded tokens.

    Token ``i`` is ``distinct[codes[i]]`` and belongs to the text at index ``text[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    text: np.ndarray
    n_texts: int


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return each row's ``doc_id`` and deobfuscated ``text``, lowercased and single-spaced."""
    broadcast_decoder = docs.sparkSession.sparkContext.broadcast(Decoder(model))

    def deobfuscate_batch(batch: pa.RecordBatch) -> Columns:
        tokens = broadcast_decoder.value.tokens(batch["text"])
        offsets = tokens.text.searchsorted(np.arange(batch.num_rows + 1))
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens.distinct.take(tokens.codes)
        )
        return {"doc_id": batch["doc_id"], "text": pc.binary_join(token_lists, " ")}

    texts = docs.select(document_id(), text_or_empty())
    return map_batches(texts, deobfuscate_batch, "doc_id bigint, text string")


class Decoder:
    """Decodes each distinct ambiguous token once, keeping results in a bounded cache."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self._known: dict[str, str] = {}

    def tokens(self, texts: pa.Array) -> Tokens:
        """Split texts on whitespace, merge spaced-out letters, and decode each token."""
        normalised = pc.ascii_trim_whitespace(pc.utf8_lower(texts.cast(pa.string())))
        token_lists = pc.ascii_split_whitespace(normalised)
        encoded = token_lists.values.dictionary_encode()
        text_indices = token_lists.value_parent_indices().to_numpy()
        tokens = Tokens(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )
        tokens = _merge_spelled_out_words(tokens)
        ambiguous = pc.match_substring_regex(tokens.distinct, _AMBIGUOUS_PATTERN)
        ambiguous = pc.or_(ambiguous, _has_repeated_char(tokens.distinct))
        decoded = [
            self._recall(token)
            for token in tokens.distinct.filter(ambiguous).to_pylist()
        ]
        distinct = pc.replace_with_mask(
            tokens.distinct, ambiguous, pa.array(decoded, pa.string())
        )
        return tokens._replace(distinct=distinct)

    def decode(self, token: str) -> str:
        """Return the lowest-cost decoding of a lowercase token.

        Each Viterbi state is a language model context.
        """
        if not any(map(str.isalpha, token)):
            return token
        costs = self.model.costs.data
        states = {GAP: (0.0, None)}
        for candidates in build_lattice(token):
            next_states = {}
            for letter, symbol, channel_cost in candidates:
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    if letter and (code := context << SYMBOL_BITS | symbol):
                        cost += costs[code]
                        context = code & CONTEXT_MASK if symbol else GAP
                    if cost < next_states.get(context, (math.inf,))[0]:
                        next_states[context] = cost, (letter, path)
            states = next_states
        letters, path = [], states[GAP][1]
        while path := path[1]:
            letters.append(path[0])
        return "".join(reversed(letters))

    def _recall(self, token: str) -> str:
        if len(token) > _MAX_CACHED_TOKEN_LENGTH:
            return self.decode(token)
        if token not in self._known:
            if len(self._known) >= _MAX_CACHED_TOKENS:
                self._known.clear()
            self._known[token] = self.decode(token)
        return self._known[token]


def build_lattice(token: str) -> Iterator[list[DecodeCandidate]]:
    """Yield the decoding candidates for each glyph, then for the trailing word boundary.

    ``token`` must contain at least one letter.
    """
    core = _TOKEN_CORE_RE.search(token)
    spelled_out = {
        i for match in _SPELLED_OUT_RE.finditer(token) for i in range(*match.span())
    }
    substitutions = (
        _MIXED_SCRIPT_SUBSTITUTIONS
        if _MIXED_SCRIPTS_RE.search(token)
        else _SUBSTITUTIONS
    )
    for match in _GLYPH_RE.finditer(token):
        i, glyph = match.start(), match[0]
        in_core = core.start() <= i < core.end()
        is_tripled = 3 * glyph in token[max(i - 2, 0) : i + 3]
        symbol = encode_symbol(glyph[0])
        letters = substitutions.get(glyph, "")
        splits_word = letters and in_core and symbol == GAP
        candidates = [(glyph, symbol, _INNER_PUNCTUATION_COST if splits_word else 0)]
        # A run of the same symbol next to a word is emphasis, not a substitution.
        if letters and (in_core or not is_tripled):
            cost = _LOOKALIKE_COST if in_core else _EDGE_LOOKALIKE_COST
            candidates += [(letter, encode_symbol(letter), cost) for letter in letters]
        is_separator = len(glyph) == 1 and glyph in SEPARATORS
        if is_separator and (i in spelled_out or not glyph.isprintable()):
            candidates.append(("", GAP, _SEPARATOR_COST))
        elif in_core and i and token[i - 1] == glyph:
            candidates.append(("", GAP, _REPEAT_COST if is_tripled else _DOUBLING_COST))
        elif in_core and is_separator:
            candidates.append(("", GAP, _ISOLATED_SEPARATOR_COST))
        yield candidates
    yield [(" ", GAP, 0)]


def _has_repeated_char(tokens: pa.Array) -> pa.Array:
    """Flag tokens with the same character twice in a row, which Arrow regexes cannot express."""
    code_points = np.frombuffer(
        concat_utf8(tokens)[0].decode().encode("utf-32-le"), "<u4"
    )
    repeats = np.flatnonzero(
        (code_points[:-1] == code_points[1:]) & (code_points[1:] != ord(" "))
    )
    ends = np.cumsum(pc.utf8_length(tokens).to_numpy() + 1)
    return pa.array(
        np.bincount(ends.searchsorted(repeats, "right"), minlength=len(tokens)) > 0
    )


def _merge_spelled_out_words(tokens: Tokens) -> Tokens:
    """Merge each run of at least ``_MIN_SPELLED_OUT`` single-character tokens into one token."""
    distinct, codes, text_indices, n_texts = tokens
    is_single_char = pc.match_substring_regex(distinct, _SINGLE_CHAR_PATTERN).to_numpy(
        zero_copy_only=False
    )[codes]
    joins_next = (
        is_single_char[:-1]
        & is_single_char[1:]
        & (text_indices[:-1] == text_indices[1:])
    )
    spans = np.flatnonzero(np.diff(joins_next, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    codes, keep_mask, merged_tokens = codes.copy(), np.ones(len(codes), bool), []
    for start, end in spans[spans[:, 1] - spans[:, 0] >= _MIN_SPELLED_OUT]:
        merged_tokens.append(" ".join(distinct.take(codes[start:end]).to_pylist()))
        codes[start], keep_mask[start + 1 : end] = (
            len(distinct) + len(merged_tokens) - 1,
            False,
        )
    distinct = pa.concat_arrays([distinct, pa.array(merged_tokens, pa.string())])
    return Tokens(distinct, codes[keep_mask], text_indices[keep_mask], n_texts)
