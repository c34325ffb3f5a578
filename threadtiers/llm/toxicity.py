"""Toxicity scoring on deobfuscated text.

A few abusive words among many benign ones make a text toxic. Training therefore first selects
*cues*, the words and word prefixes that occur almost exclusively in toxic documents, and then fits
a logistic regression on them. Texts are deobfuscated by :mod:`threadtiers.llm.deobfuscation` before
both steps and before scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from threadtiers.llm.batches import Columns, map_batches, map_partitions, runs
from threadtiers.llm.character_model import CharacterModel, fit_character_model
from threadtiers.llm.corpus import document_id, text_or_empty
from threadtiers.llm.deobfuscation import Decoder, Tokens
from threadtiers.llm.linear import LogisticModel, SparseRows, fit_logistic
from threadtiers.llm.words import Words
from threadtiers.plans.lineage import spooled
from threadtiers.plans.skew import bounded_join

# Cue prefix lengths in characters, taken from a word with a trailing space appended.
_CUE_LENGTHS = (4, 5, 6, 32)
# Benign text may contain one cue by chance per this many words.
_WORDS_PER_STRAY_CUE = 100
# Size of the sliding window that is scored separately, regardless of document length.
_WINDOW_WORDS = 300
# Larger batches have more tokens in common across their texts.
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for fitting up to ``max_cues`` weights on at most ``max_labels`` labelled documents.

    Documents are sampled by hash. A cue must occur in at least ``min_toxic_texts`` toxic texts, and
    at least ``min_precision`` of the labelled texts that contain it must be toxic.
    """

    max_labels: int = 20_000
    max_cues: int = 20_000
    min_toxic_texts: int = 3
    min_precision: float = 0.8
    prior_variance: float = 3_000.0
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    cues: pa.Array
    scorer: LogisticModel


class _CueHits(NamedTuple):
    """A batch's hits, sorted by position: word ``place[i]``, in ``text[i]``, matches ``cue[i]``."""

    place: np.ndarray
    text: np.ndarray
    cue: np.ndarray
    text_lengths: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the character language model on all of ``docs`` and the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and an
    id with conflicting labels is treated as toxic. Duplicates of a labelled text count once. If
    there are no cues or a class is missing, the model predicts the smoothed toxic base rate.
    """
    character_model = fit_character_model(docs)
    decoder = docs.sparkSession.sparkContext.broadcast(Decoder(character_model))
    labelled = spooled(_labelled_texts(docs, labels, config), "labelled")
    cues = _find_cues(labelled, decoder, config)
    scorer = fit_logistic(
        labelled,
        lambda texts: cue_features(decoder.value.tokens(texts), cues),
        len(cues),
        config.prior_variance,
    )
    decoder.destroy()
    return ToxicityModel(character_model, cues, scorer)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` (0 to 1) of its deobfuscated text.

    The score is the maximum over the full text and the window with the most cues, so a toxic
    passage is not diluted in a long document.

    A null or empty text scores the same as any text without cues. The score depends only on the
    text, so duplicate rows get the same score. Other columns are ignored.
    """
    decoder = docs.sparkSession.sparkContext.broadcast(Decoder(model.characters))
    cues, scorer = model.cues, model.scorer

    def score_batch(batch: pa.RecordBatch) -> Columns:
        hits = _find_cue_hits(decoder.value.tokens(batch["text"]), cues)
        doc_scores = scorer.probabilities(_normalise_cue_counts(hits, len(cues)))
        window_scores = scorer.probabilities(
            _normalise_cue_counts(_densest_windows(hits), len(cues))
        )
        return {
            "doc_id": batch["doc_id"],
            "score": np.maximum(doc_scores, window_scores),
        }

    texts = docs.select(document_id(), text_or_empty())
    return map_batches(texts, score_batch, "doc_id bigint, score double", _BATCH_BYTES)


def cue_features(tokens: Tokens, cues: pa.Array) -> SparseRows:
    """Return cue counts normalised by each text's total hits plus a smoothing term for chance hits.

    A few strong cues thus weigh nearly as much as many, while one cue in a long text weighs little.
    """
    return _normalise_cue_counts(_find_cue_hits(tokens, cues), len(cues))


def _find_cue_hits(tokens: Tokens, cues: pa.Array) -> _CueHits:
    words = _split_words(tokens)
    position_arrays, cue_arrays = [], []
    for prefixes in _word_prefixes(words.distinct):
        cue_idx = pc.index_in(prefixes, cues).fill_null(-1).to_numpy()[words.codes]
        position_arrays.append(np.flatnonzero(cue_idx >= 0))
        cue_arrays.append(cue_idx[cue_idx >= 0])
    order = np.argsort(np.hstack(position_arrays))
    positions = np.hstack(position_arrays)[order]
    cue_idx = np.hstack(cue_arrays)[order]
    return _CueHits(
        positions,
        words.text[positions],
        cue_idx,
        np.bincount(words.text, minlength=tokens.n_texts),
    )


def _normalise_cue_counts(hits: _CueHits, n_cues: int) -> SparseRows:
    n_texts = len(hits.text_lengths)
    counts = SparseRows.counting(hits.text, hits.cue, (n_texts, n_cues))
    totals = np.bincount(counts.rows, counts.values, n_texts)
    totals = totals + 1 + hits.text_lengths / _WORDS_PER_STRAY_CUE
    return replace(counts, values=counts.values / totals[counts.rows])


def _densest_windows(hits: _CueHits) -> _CueHits:
    """Restrict each text to the window with the most hits.

    There is always an optimal window that starts at a hit, so only those windows are checked.
    """
    text_ends = hits.text.searchsorted(hits.text, "right")
    window_ends = np.minimum(
        hits.place.searchsorted(hits.place + _WINDOW_WORDS), text_ends
    )
    hit_counts = window_ends - np.arange(len(window_ends))
    best_starts = np.lexsort((-hit_counts, hits.text))[
        np.flatnonzero(np.diff(hits.text, prepend=-1))
    ]
    window_idx, offset = runs(hit_counts[best_starts])
    hit_idx = best_starts[window_idx] + offset
    lengths = np.minimum(hits.text_lengths, _WINDOW_WORDS)
    return _CueHits(hits.place[hit_idx], hits.text[hit_idx], hits.cue[hit_idx], lengths)


def _labelled_texts(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    targets = (
        labels.select(document_id(), col("toxic").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("target"))
        .orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_labels)
    )
    texts = docs.select(document_id(), text_or_empty())
    return (
        bounded_join(texts, targets, "doc_id", config.max_labels)
        .drop("doc_id")
        .distinct()
    )


def _find_cues(
    labelled: DataFrame, decoder: Broadcast, config: ToxicityTrainingConfig
) -> pa.Array:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = _split_words(decoder.value.tokens(batch["text"]))
            for prefixes in _word_prefixes(words.distinct):
                dict_encoded = prefixes.dictionary_encode("encode")
                shape = words.n_texts, len(dict_encoded.dictionary)
                prefix_idx = dict_encoded.indices.to_numpy()[words.codes]
                counts = SparseRows.counting(words.text, prefix_idx, shape)
                targets = batch["target"].to_numpy()[counts.rows]
                yield {
                    "cue": dict_encoded.dictionary,
                    "toxic": np.bincount(counts.columns, targets, shape[1]),
                    "texts": np.bincount(counts.columns, minlength=shape[1]),
                }

    n_toxic = col("toxic")
    cues = (
        map_partitions(
            labelled,
            count_doc_frequencies,
            "cue string, toxic double, texts bigint",
            _BATCH_BYTES,
        )
        .filter(col("cue").isNotNull())
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter(n_toxic >= config.min_toxic_texts)
        .filter(n_toxic >= config.min_precision * col("texts"))
        .orderBy(n_toxic.desc(), "cue")
        .limit(config.max_cues)
    )
    return pa.array([row.cue for row in cues.collect()], pa.string())


def _split_words(tokens: Tokens) -> Tokens:
    """Split tokens into alphanumeric words."""
    words = Words.normalised(tokens.distinct)
    token_idx, offset = runs(words.counts[tokens.codes])
    codes = words.offsets[tokens.codes[token_idx]] + offset
    return Tokens(words.strings(), codes, tokens.text[token_idx], tokens.n_texts)


def _word_prefixes(words: pa.Array) -> Iterator[pa.Array]:
    """Yield word prefixes for each cue length, with null where a shorter one covered the word."""
    terminated = pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(terminated)
    for prev_length, length in pairwise((0, *_CUE_LENGTHS)):
        prefixes = pc.utf8_slice_codeunits(terminated, 0, length)
        yield pc.if_else(pc.greater(lengths, prev_length), prefixes, None)
