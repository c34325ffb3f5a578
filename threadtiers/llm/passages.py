"""Split texts into overlapping passages of hashed terms."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from threadtiers.llm.batches import sizes_to_offsets, runs
from threadtiers.llm.words import Words

# A passage is two adjacent strips (fixed-size word chunks), so any span of this many words is
# fully contained in at least one passage.
STRIP_WORDS = 16
PASSAGE_WORDS = 2 * STRIP_WORDS


@dataclass(frozen=True)
class Passages:
    """Overlapping passages for a batch of texts. Texts without words produce no passages.

    ``strips`` has one row of terms per strip, padded with the sentinel ``n_terms``. Terms are
    deduplicated within each strip so that a repeated word cannot dominate. Passage ``i`` covers
    strip ``first_strip[i]`` and the next one, starting at word ``start[i]`` of text ``text[i]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    strips: np.ndarray
    first_strip: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_terms: int) -> "Passages":
        words = Words.normalised(texts)
        hashes, counts = words.hashes(), words.counts
        n_passages = np.maximum((counts - 1) // STRIP_WORDS, counts > 0)
        strip_offsets = sizes_to_offsets(n_passages + (counts > 0))
        terms = np.full(strip_offsets[-1] * STRIP_WORDS, n_terms, np.int32)
        shifts = strip_offsets * STRIP_WORDS - words.offsets
        positions = np.arange(len(hashes)) + np.repeat(shifts[:-1], counts)
        terms[positions] = ((hashes >> 32) * n_terms) >> 32
        text_idx, passage_idx = runs(n_passages)
        strips = np.sort(terms.reshape(-1, STRIP_WORDS), axis=1)
        strips[:, 1:][strips[:, 1:] == strips[:, :-1]] = n_terms
        return cls(
            hashes,
            words.offsets,
            strips,
            strip_offsets[text_idx] + passage_idx,
            text_idx,
            passage_idx * STRIP_WORDS,
        )

    def words_of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def terms(self) -> np.ndarray:
        """Return one sorted row of terms per passage."""
        halves = self.strips[self.first_strip], self.strips[self.first_strip + 1]
        return np.sort(np.hstack(halves), axis=1)

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by ``term_vectors`` (one row per term)."""
        sums = np.empty((len(self.strips), term_vectors.shape[1]), term_vectors.dtype)
        # Process strips in small batches so the gathered rows stay in the CPU cache.
        for start in range(0, len(sums), 64):
            batch = slice(start, start + 64)
            term_vectors.take(self.strips[batch].T, axis=0).sum(axis=0, out=sums[batch])
        return sums[self.first_strip] + sums[self.first_strip + 1]

    def add_transposed_times(
        self, passage_vectors: np.ndarray, total: np.ndarray
    ) -> None:
        """Add each passage's vector in place to its terms' rows in ``total``, skipping padding."""
        strip_vectors = np.zeros((len(self.strips), total.shape[1]), total.dtype)
        strip_vectors[self.first_strip] = passage_vectors
        strip_vectors[self.first_strip + 1] += passage_vectors
        terms = self.strips.ravel().astype(np.min_scalar_type(len(total)))
        strip_idx = np.argsort(terms, kind="stable") // STRIP_WORDS
        counts = np.bincount(terms, minlength=len(total))[:-1]
        present_terms = np.flatnonzero(counts)
        term_offsets = sizes_to_offsets(counts)
        counts = counts[present_terms]
        # Sum terms with the same frequency in one vectorised operation.
        for count in np.unique(counts):
            term_ids = present_terms[counts == count]
            positions = term_offsets[term_ids] + np.arange(count)[:, None]
            total[term_ids] += strip_vectors.take(strip_idx[positions], axis=0).sum(
                axis=0
            )
