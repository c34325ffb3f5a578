"""Line-level quality filtering: drop lines that fail a rule, then check how much text was removed.

Implemented as a single projection of built-in functions, with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threadtiers.llm.corpus import (
    WORD_PATTERN,
    with_passthrough_columns,
    evaluate_once,
    restore_columns,
    text_or_empty,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r" [|>»›·•/] "
_MARK_RUN = r"[!?#*$%&|<>=~^_]{2,}"
_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]{0,3}(?:\s|\z)|[。！？]"""

# A line that consists of one of these phrases is page navigation.
_NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "share",
    "print",
    r"page \d+ of \d+",
)
# A short line that contains one of these phrases is a boilerplate notice.
_NOTICE_PHRASES = (
    "all rights reserved",
    "©",
    r"copyright (?:\(c\) )?\d{4}",
    "licensed under",
    r"released under the .{1,40} licen[cs]e",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (?:use|service)",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "click here",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules and the document-level filter."""

    # A line is a menu if it has at least one separator per this many words.
    words_per_separator: int = 6
    # Longer lines are treated as prose even if they contain a notice phrase.
    max_notice_chars: int = 200
    # Prose has at least one sentence terminator per this many words.
    words_per_sentence: int = 150
    # A line is noise if it has at least one punctuation run ("!!", "###") per this many words.
    words_per_mark_run: int = 4
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return every row of ``docs`` with its cleaned text, quality metrics and a ``kept`` flag.

    - ``clean_text`` omits the lines that fail a rule. ``n_navigation_lines``,
      ``n_boilerplate_lines`` and ``n_punctuation_lines`` count them by the first rule failed, and
      ``lost_share`` is the fraction of characters removed. Blank lines pass every rule.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an
      earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once) are
      computed on the original text.
    - ``base_failed`` flags a text that is too short or too repetitive. ``kept`` is true if it is
      neither and ``lost_share`` is at most ``max_lost_share``.

    A null or empty text has zero counts and is not kept. Rows are evaluated independently, so ids
    and duplicate rows have no effect. Output columns overwrite input columns of the same name.
    """
    text, lines, words, failed_rules = map(col, ("text", "lines", "words", "faults"))
    annotated = (
        with_passthrough_columns(docs, text_or_empty())
        .withColumn("lines", evaluate_once(split(text, "\n")))
        .withColumn(
            "faults",
            evaluate_once(
                transform(lines, lambda line: _first_failed_rule(line, rules))
            ),
        )
        .withColumn("words", evaluate_once(_words(text)))
        .withColumn("windows", evaluate_once(_sorted_trigrams(words)))
    )
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "clean_text": array_join(
            F.filter(lines, lambda _, i: failed_rules[i].isNull()), "\n"
        ),
        **{
            f"n_{rule}_lines": _count_occurrences(failed_rules, rule)
            for rule in LINE_RULES
        },
        "n_words": size(words).cast("bigint"),
        "word_chars": length(concat_ws("", words)).cast("bigint"),
        "n_symbols": regexp_count(text, lit(SYMBOL)).cast("bigint"),
        "n_dup_lines": (
            size(non_blank_lines) - size(array_distinct(non_blank_lines))
        ).cast("bigint"),
        "n_repeat_words": _count_repeated_words(col("windows")).cast("bigint"),
    }
    metrics_struct = struct(*(metric.alias(name) for name, metric in metrics.items()))
    with_metrics = annotated.select(
        "*", length(text).alias("length"), inline(array(metrics_struct))
    )

    lost_share = (col("length") - length("clean_text")) / greatest("length", lit(1))
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    filter_columns = {
        "lost_share": lost_share,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
    }
    return restore_columns(
        with_metrics, docs, **{name: col(name) for name in metrics}, **filter_columns
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes them all."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern)).cast("bigint")

    # Counting spaces is accurate enough for a density check and much cheaper than tokenizing.
    n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1

    def is_dense(pattern: str, words_per_match: int) -> Column:
        return (count_matches(pattern) >= 2) & (
            count_matches(pattern) * words_per_match >= n_words
        )

    is_short = length(line) <= rules.max_notice_chars
    is_nav_phrase = is_short & line.rlike(
        rf"(?i)\A\W*(?:{'|'.join(_NAVIGATION_PHRASES)})\W*\z"
    )
    is_notice = is_short & line.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(_NOTICE_PHRASES)})")
    is_terminated = right(rtrim(line), lit(5)).rlike(rf"(?:{_SENTENCE_END}|:)\s*\z")
    is_unpunctuated = ~is_terminated & (
        count_matches(_SENTENCE_END) * rules.words_per_sentence < n_words
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(
            is_nav_phrase | is_dense(_MENU_SEPARATOR, rules.words_per_separator),
            "navigation",
        )
        .when(is_notice, "boilerplate")
        .when(
            is_unpunctuated | is_dense(_MARK_RUN, rules.words_per_mark_run),
            "punctuation",
        )
    )


def _words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches. Splitting on one literal character is twice as fast."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("bigint")


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram's hash and position, sorted so that duplicates are adjacent."""
    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))

    def build_trigram(word: Column, i: Column) -> Column:
        return struct(
            xxhash64(word, words[i + 1], words[i + 2]).alias("hash"), i.alias("at")
        )

    return sort_array(transform(start_words, build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def has_duplicate(trigram: Column, i: Column) -> Column:
        return (get(trigrams, i - 1)["hash"] == trigram["hash"]) | (
            get(trigrams, i + 1)["hash"] == trigram["hash"]
        )

    word_positions = transform(
        F.filter(trigrams, has_duplicate), lambda t: sequence(t["at"], t["at"] + 2)
    )
    return size(array_distinct(flatten(word_positions)))
