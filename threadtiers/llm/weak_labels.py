"""Weak supervision for quality labels: a label model combines the votes of heuristic labellers.

The model is that of Dawid and Skene (1979): votes are conditionally independent given a document's
true class, and each labeller has its own confusion matrix, estimated by expectation-maximisation.
Vote pattern counts are sufficient statistics, so Spark aggregates them in one pass over the corpus
and the model is fitted on at most ``3 ** len(labellers)`` patterns.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadtiers.llm.batches import count_cells
from threadtiers.llm.corpus import text_or_empty
from threadtiers.llm.words import Words, mix_bits

BAD, ABSTAIN, GOOD = range(3)
MAX_LABELLERS = 12


class Labeller(NamedTuple):
    """Labelling function that votes when a metric reaches a class's threshold, else abstains."""

    measure: str
    good: float
    bad: float

    def votes(self, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.bad) / (self.good - self.bad)
        return np.select([scaled <= 0, scaled >= 1], [BAD, GOOD], ABSTAIN)


LABELLERS = (
    Labeller("n_words", good=100, bad=20),
    Labeller("plain_share", good=0.95, bad=0.7),
    Labeller("marked_share", good=0.01, bad=0.1),
    Labeller("lower_case_share", good=0.8, bad=0.6),
    Labeller("short_word_share", good=0.15, bad=0.05),
    Labeller("sentence_share", good=0.03, bad=0.01),
    Labeller("echo_share", good=0.05, bad=0.2),
    Labeller("repeated_phrase_share", good=0.1, bad=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """Parameters ``prior[c]`` and ``emissions[c, labeller, vote]`` for the classes bad and good."""

    labellers: tuple[Labeller, ...]
    prior: np.ndarray
    emissions: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """Estimated accuracy of each labeller, excluding abstentions."""
        bad, good = self.prior[:, None, None] * self.emissions
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        accuracies = (correct / (correct + incorrect)).tolist()
        return {
            labeller.measure: acc for labeller, acc in zip(self.labellers, accuracies)
        }

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        likelihoods = self.emissions[:, np.arange(len(self.labellers)), votes]
        bad, good = self.prior[:, None] * likelihoods.prod(axis=2)
        return good / (bad + good)


def compute_text_metrics(words: Words) -> Mapping[str, np.ndarray]:
    """Compute each text's word count and prose quality ratios, for any alphabetic language."""
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    counts = words.counts
    doc_ids = np.repeat(np.arange(len(counts)), counts)
    first_bytes = data[words.starts]
    last_bytes = data[words.ends - 1]

    def in_charset(values: np.ndarray, charset: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(charset))[values]

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            doc_ids[: len(mask)][mask], minlength=len(counts)
        ) / np.maximum(counts, 1)

    upper = bytes(range(ord("A"), ord("Z") + 1))
    non_ascii = bytes(range(128, 256))
    letters = upper + upper.lower() + non_ascii
    # Salt the hashes with the document index so that words never match across documents.
    salted = mix_bits(hashes + doc_ids.astype(np.uint64))
    # Consecutive duplicate words do not count as evidence of prose.
    not_repeat = np.diff(salted, prepend=~salted[:1]) != 0
    start_chars = letters + b"0123456789(\"'"
    end_chars = letters + b"0123456789)\"'.,:;?"
    is_plain = (
        not_repeat
        & in_charset(first_bytes, start_chars)
        & in_charset(last_bytes, end_chars)
    )
    is_eos = (
        not_repeat
        & in_charset(last_bytes, b".?!")
        & in_charset(data[words.ends - 2], letters)
    )
    trigram_hashes = mix_bits(mix_bits(salted[:-2]) + salted[1:-1]) + salted[2:]
    codes = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    return {
        "n_words": counts,
        "plain_share": word_ratio(is_plain),
        "marked_share": word_ratio(in_charset(last_bytes, b"!#$%&*+<=>@\\^_|~")),
        "lower_case_share": word_ratio(
            is_plain & in_charset(first_bytes, upper.lower() + non_ascii)
        ),
        "short_word_share": word_ratio(is_plain & (words.ends - words.starts <= 3)),
        "sentence_share": word_ratio(is_eos),
        "echo_share": word_ratio(salted[:-2] == salted[2:]),
        "repeated_phrase_share": word_ratio(
            np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        ),
    }


def apply_labellers(
    texts: pa.Array, labellers: tuple[Labeller, ...] = LABELLERS
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    metrics = compute_text_metrics(Words.of(texts))
    return np.column_stack(
        [labeller.votes(metrics[labeller.measure]) for labeller in labellers]
    )


def fit_label_model(
    docs: DataFrame, labellers: tuple[Labeller, ...] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' reliability from their votes on all of ``docs``."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"need 1 to {MAX_LABELLERS} labellers")
    place_values = 3 ** np.arange(len(labellers))
    counts = count_cells(
        docs.select(text_or_empty()),
        lambda batch: apply_labellers(batch["text"], labellers) @ place_values,
        3 ** len(labellers),
    )
    observed = np.flatnonzero(counts)
    return fit_em(labellers, observed[:, None] // place_values % 3, counts[observed])


def fit_em(
    labellers: tuple[Labeller, ...],
    patterns: np.ndarray,
    counts: np.ndarray,
    tol: float = 1e-9,
    max_iter: int = 10_000,
) -> LabelModel:
    """Run EM on distinct vote patterns and their counts, initialised by majority vote."""
    one_hot_votes = np.eye(3)[patterns]
    # Pseudocounts that favour the correct class prevent label switching on small datasets.
    pseudocounts = np.array([[2.0, 1, 0.5], [0.5, 1, 2.0]])[:, None, :]
    p_good = (patterns.mean(axis=1) > ABSTAIN).astype(float)
    for _ in range(max_iter):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("cp,plv->clv", class_counts, one_hot_votes) + pseudocounts
        )
        prior = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
        model = LabelModel(
            labellers, prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        p_good, prev_p_good = model.posteriors(patterns), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < tol:
            return model
    warnings.warn(
        f"the label model has not settled after {max_iter} iterations", stacklevel=2
    )
    return model
