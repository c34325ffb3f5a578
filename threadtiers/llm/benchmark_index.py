"""An in-memory index of a block of benchmark items, for searching document batches in a task."""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from threadtiers.llm.latent_space import normalise_rows
from threadtiers.llm.leak_checks import BenchmarkItem, Leak, LeakRule
from threadtiers.llm.passages import PASSAGE_WORDS, STRIP_WORDS, Passages
from threadtiers.llm.words import Words

# Longer items are split into sections so that partial leaks are detected.
_SECTION_WORDS = 128
# If an item has no answer, its last sentence is used instead, clamped to this word count range.
_ANSWER_WORDS = range(4, 9)
_SENTENCE_BREAK = re.compile(r"[.?!:]\s+(?=\w)")

_COSINE_BATCH_SIZE = 1 << 18


class BenchmarkIndex:
    """An index of tokenised item sections, with passages embedded as latent-space unit vectors.

    Sections overlap by ``min_run - 1`` words, so any ``min_run``-word excerpt falls within one.
    The overlap is excluded from the section length used in other leak types' coverage thresholds.
    """

    def __init__(
        self,
        items: Sequence[Row],
        idf: np.ndarray,
        components: np.ndarray,
        min_run: int,
    ):
        self._term_weights = idf**2
        self._term_vectors = components * idf[:, None]
        sections = (
            section
            for item in items
            for section in _overlapping_sections(item, min_run - 1)
        )
        self._item_ids, texts, answers, lengths = zip(*sections)
        self._passages, self._vectors = passages, _ = self._embedded(pa.array(texts))
        answers = Words.normalised(pa.array(answers))
        self._sections = []
        for i, answer in enumerate(np.split(answers.hashes(), answers.offsets[1:-1])):
            words = passages.words_of(i).tolist()
            self._sections.append(
                BenchmarkItem(words[: lengths[i]], answer.tolist(), words[lengths[i] :])
            )
        # Relax the threshold for short sections: filling only part of a passage lowers the cosine.
        section_lengths = np.diff(passages.offsets)[passages.text]
        self._allowances = np.sqrt(np.minimum(section_lengths / STRIP_WORDS, 1)).astype(
            np.float32
        )

        terms = passages.terms()
        self._weights = self._term_weights[terms].sum(axis=1)
        self._term_bits = np.zeros((len(texts), len(idf) // 8 + 1), np.uint8)
        bit_masks = (1 << (terms & 7)).astype(np.uint8)
        np.bitwise_or.at(
            self._term_bits, (passages.text[:, None], terms >> 3), bit_masks
        )

    def search(
        self, texts: pa.Array, min_cosine: float, rule: LeakRule
    ) -> dict[tuple[int, int | None], tuple[Leak, float]]:
        """Return the strongest leak and its cosine similarity, keyed by text index and item id."""
        passages, vectors = self._embedded(texts)
        best_matches = {}
        for doc_passage, item_passage, cosine in self._candidates(
            passages.terms(), vectors, min_cosine, rule
        ):
            text_index = int(passages.text[doc_passage])
            section_index = self._passages.text[item_passage]
            item = self._sections[section_index]
            item_offset = self._passages.start[item_passage]
            start = (
                passages.start[doc_passage]
                - int(rule.stretch * item_offset)
                - PASSAGE_WORDS
            )
            max_span = int(rule.stretch * (len(item.words) + len(item.onward)))
            end = start + max_span + len(item.answer) + 2 * PASSAGE_WORDS
            if leak := item.leak_in(
                passages.words_of(text_index)[max(start, 0) : end].tolist(), rule
            ):
                key = text_index, self._item_ids[section_index]
                best_matches[key] = max(
                    best_matches.get(key, (leak, cosine)), (leak, cosine)
                )
        return best_matches

    def _embedded(self, texts: pa.Array) -> tuple[Passages, np.ndarray]:
        passages = Passages.of(texts, len(self._term_weights) - 1)
        return passages, normalise_rows(passages.times(self._term_vectors))

    def _candidates(
        self, terms: np.ndarray, vectors: np.ndarray, min_cosine: float, rule: LeakRule
    ) -> Iterator[tuple[int, int, float]]:
        """Yield alignment candidates as (document passage index, item passage index, cosine).

        A single rare word can make two passages similar. Such false positives are common, so cheaply
        prune pairs that share less than half the term weight of a leak at the rule's thresholds.
        """
        min_shared_weights = (
            self._weights * rule.min_share_with_answer / rule.stretch / 2
        )
        batch_size = max(_COSINE_BATCH_SIZE // (len(self._vectors) or 1), 1)
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self._vectors.T
            similar_pairs = np.flatnonzero(cosines >= min_cosine * self._allowances)
            doc_passages, item_passages = np.divmod(
                similar_pairs + start * len(self._vectors), len(self._vectors)
            )
            shared_weights = self._shared_weights(
                terms[doc_passages], self._passages.text[item_passages]
            )
            is_candidate = shared_weights >= min_shared_weights[item_passages]
            yield from zip(
                doc_passages[is_candidate],
                item_passages[is_candidate],
                cosines.ravel()[similar_pairs[is_candidate]].tolist(),
            )

    def _shared_weights(
        self, terms: np.ndarray, section_indices: np.ndarray
    ) -> np.ndarray:
        """For each row of ``terms``, sum the squared IDF of the terms also found in its section."""
        bitmap_bytes = self._term_bits.take(
            (terms >> 3) + section_indices[:, None] * self._term_bits.shape[1]
        )
        is_shared = bitmap_bytes >> (terms.astype(np.uint8) & 7) & 1
        return np.einsum("ij,ij->i", self._term_weights.take(terms), is_shared)


def _overlapping_sections(
    item: Row, overlap: int
) -> Iterator[tuple[int | None, str, str, int]]:
    """Yield each section extended by up to ``overlap`` words, with its original word count.

    Words are counted after normalisation, so standalone symbols do not use up the overlap.
    """
    sections = list(_sections(item))
    words = Words.normalised(pa.array([text for _, text, _ in sections]))
    tokens = words.strings()
    for (item_id, text, answer), length, end in zip(
        sections, words.counts, words.offsets[1:]
    ):
        overlap_words = tokens[end : end + overlap].to_pylist() if length else []
        yield item_id, " ".join([text, *overlap_words]), answer, length


def _sections(item: Row) -> Iterator[tuple[int | None, str, str]]:
    """Split an item into evenly sized sections, yielding (item id, text, answer) for each."""
    words = item.text.split()
    num_sections = math.ceil(len(words) / _SECTION_WORDS) or 1
    for start, end in pairwise(np.linspace(0, len(words), num_sections + 1, dtype=int)):
        text = " ".join(words[start:end])
        last_sentence_length = len(_SENTENCE_BREAK.split(text)[-1].split())
        answer_length = min(
            max(last_sentence_length, _ANSWER_WORDS[0]), _ANSWER_WORDS[-1]
        )
        yield item.item_id, text, item.answer or " ".join(
            words[start:end][-answer_length:]
        )
