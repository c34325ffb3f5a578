"""Queries that run each operator on its full input table, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from threadtiers.llm.chat_rotation import rotate_perspectives
from threadtiers.llm.corpus import read_table
from threadtiers.llm.decontamination import flag_contamination
from threadtiers.llm.html_extraction import extract_main_text
from threadtiers.llm.line_dedup import dedup_lines
from threadtiers.llm.packing import pack_documents
from threadtiers.llm.quality_classifier import fit_quality_model, score_quality
from threadtiers.llm.quality_rules import LINE_RULES, apply_quality_rules
from threadtiers.llm.simhash import simhash_components
from threadtiers.llm.substring_dedup import dedup_substrings
from threadtiers.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.7


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with that participant's loss mask."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occurred earlier in the corpus from every document."""
    return dedup_substrings(_read_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels for a third of the ids."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character or one word."""
    return dedup_lines(_read_texts(spark, data_dir), min_words=8)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of four-word shingles are within Hamming distance 4."""
    return simhash_components(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the placement of each piece."""
    return pack_documents(_read_texts(spark, data_dir), with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained only on heuristics."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report which item it contains."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
