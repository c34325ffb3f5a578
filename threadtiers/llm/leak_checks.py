"""Check a region of a document for benchmark contamination."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    A window of ``stretch`` times the item's length must contain a fraction of its words in order:
    ``min_share``, or ``min_share_with_answer`` if the answer appears verbatim. Fewer than
    ``min_words`` words can match by chance, so shorter items require an exact match. A shared
    n-gram of ``min_run`` words, at least ``min_words`` of them distinct, is always a leak.
    """

    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_words: int = 10
    stretch: float = 1.5
    min_run: int = 20


class Leak(NamedTuple):
    lcs_share: float
    has_answer: bool


class BenchmarkItem:
    """The words of a benchmark item and its answer, preprocessed for repeated comparisons.

    For a section of an item, ``onward`` holds the following words, so n-grams can extend past it.
    """

    def __init__(
        self, words: list[int], answer: list[int], following_words: Sequence[int] = ()
    ):
        self.words = words
        self.answer = answer
        self.onward = following_words
        self._places = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position

    def common_length(self, words: Iterable[int]) -> int:
        """Return the longest common subsequence length (bit-parallel, after Crochemore et al.)."""
        full_mask = unmatched = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & position_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return len(self.words) - unmatched.bit_count()

    def leak_in(self, region: list[int], rule: LeakRule) -> Leak | None:
        n_words = len(self.words)
        min_lcs = min(rule.min_words, n_words)
        min_lcs = min(max(min_lcs, rule.min_share_with_answer * n_words), rule.min_run)
        if self.common_length(region) < min_lcs and not self._is_quoted_across(
            region, rule
        ):
            return None
        has_answer = bool(self.answer) and _contains_ngram(self.answer, region)
        if _contains_ngram(self.words, region):
            return Leak(1.0, has_answer)
        window_size = int(rule.stretch * n_words)
        starts = (i for i, word in enumerate(region) if word in self._places)
        lcs = max(
            self.common_length(region[start : start + window_size]) for start in starts
        )
        min_share = rule.min_share_with_answer if has_answer else rule.min_share
        if lcs < max(rule.min_words, min_share * n_words) and not self._is_quoted_in(
            region, rule
        ):
            return None
        return Leak(lcs / n_words, has_answer)

    def _is_quoted_in(self, region: list[int], rule: LeakRule) -> bool:
        return _has_shared_ngram([*self.words, *self.onward], region, rule)

    def _is_quoted_across(self, region: list[int], rule: LeakRule) -> bool:
        """Return whether a region has both a shared n-gram and the section's boundary bigram."""
        bigram = [*self.words[-1:], *self.onward[:1]]
        return (
            len(bigram) == 2
            and _contains_ngram(bigram, region)
            and self._is_quoted_in(region, rule)
        )


def _has_shared_ngram(
    words: Sequence[int], region: Sequence[int], rule: LeakRule
) -> bool:
    shared_ngrams = _ngrams(words, rule.min_run) & _ngrams(region, rule.min_run)
    return any(len(set(ngram)) >= rule.min_words for ngram in shared_ngrams)


def _ngrams(words: Sequence[int], n: int) -> set[tuple[int, ...]]:
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def _contains_ngram(ngram: Sequence[int], words: Sequence[int]) -> bool:
    return any(
        words[i : i + len(ngram)] == ngram
        for i, word in enumerate(words)
        if word == ngram[0]
    )
