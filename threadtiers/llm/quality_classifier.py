"""Document quality classifier trained with weak supervision, without manual annotation.

The label model in :mod:`threadtiers.llm.weak_labels` combines heuristic votes into posterior
labels, which train a linear scorer on hashed features. The features include the words themselves,
so the scorer can also classify documents on which the heuristics abstain or disagree.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtiers.llm.batches import Columns, map_batches
from threadtiers.llm.corpus import document_id, sample_texts, text_or_empty
from threadtiers.llm.linear import LogisticModel, SparseRows, fit_logistic
from threadtiers.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    apply_labellers,
    fit_label_model,
)
from threadtiers.llm.words import Words, mix_bits
from threadtiers.plans.lineage import spooled

FEATURE_BITS = 14

# Character class per byte: "a" for lower case and non-ASCII, "A" for upper case and "0" for digits.
# All other bytes map to themselves.
_FEATURE_KINDS = np.arange(256, dtype=np.uint64)
_FEATURE_KINDS[ord("a") : ord("z") + 1] = _FEATURE_KINDS[128:] = ord("a")
_FEATURE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_FEATURE_KINDS[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    scorer: LogisticModel


def fit_quality_model(
    docs_df: DataFrame,
    labellers: tuple[Labeller, ...] = LABELLERS,
    sample_size: int = 10_000,
    seed: int = 42,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on about ``sample_size`` of them."""
    label_model = fit_label_model(docs_df, labellers)

    def label_batch(batch: pa.RecordBatch) -> Columns:
        posteriors = label_model.posteriors(apply_labellers(batch["text"], labellers))
        return {"text": batch["text"], "target": posteriors.round(3)}

    sample_df = sample_texts(docs_df, sample_size, seed)
    labelled_df = spooled(
        map_batches(sample_df, label_batch, "text string, target double"), "weak-labels"
    )
    scorer = fit_logistic(
        labelled_df, hashed_features, 1 << FEATURE_BITS, prior_variance=10
    )
    return QualityModel(label_model, scorer)


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of good quality) and ``kept`` for each row.

    Null texts and texts without words score 0. ``kept`` is true when ``score >= threshold``. Each
    row is scored independently on its full text, so duplicates get the same score. Other columns
    are ignored.
    """
    scorer = model.scorer

    def score_batch(batch: pa.RecordBatch) -> Columns:
        features = hashed_features(batch["text"])
        has_words = np.bincount(features.rows, minlength=batch.num_rows) > 0
        return {
            "doc_id": batch["doc_id"],
            "score": scorer.probabilities(features) * has_words,
        }

    texts_df = docs_df.select(document_id(), text_or_empty())
    scores_df = map_batches(texts_df, score_batch, "doc_id bigint, score double")
    return scores_df.withColumn("kept", col("score") >= threshold)


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return square-root frequencies of each text's words, word shapes and log-length bucket.

    A word shape encodes the character classes of the first and last byte, and whether the word
    repeats either of the previous two words.
    """
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    counts = words.counts
    text_idx = np.repeat(np.arange(len(counts)), counts)
    word_shapes = (
        _FEATURE_KINDS[data[words.starts]] << 8 | _FEATURE_KINDS[data[words.ends - 1]]
    )
    for lag in (1, 2):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            text_idx[lag:] == text_idx[:-lag]
        )
        word_shapes[lag:][is_repeat] |= np.uint64(1 << 16 + lag)
    length_buckets = np.log2(counts + 1).astype(np.uint64) << 20
    features = (
        np.concatenate(
            [hashes, mix_bits(word_shapes), mix_bits(length_buckets)[text_idx]]
        )
        >> 64 - FEATURE_BITS
    )
    shape = len(counts), 1 << FEATURE_BITS
    feature_counts = SparseRows.counting(
        np.tile(text_idx, 3), features.view(np.int64), shape
    )
    return replace(
        feature_counts,
        values=np.sqrt(feature_counts.values / counts[feature_counts.rows]),
    )
