"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

All logic uses per-row Spark expressions, so there are no shuffles or Python UDFs. Duplicates are found by sorting,
which keeps very long texts at O(n log n). The output has one row per input row, including duplicate rows and null
ids. A null text is treated as empty: all its counts are 0 and it is rejected. Empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN
from ratecast.operators.reshape import with_computed_once

LINE_RULES = ("boilerplate", "navigation", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…:;]["'”’»)\]]*(\s|$)|[。！？]"""
_NOISE_PATTERN = r"[#*$%&<>=~^_]{2,}|[!?]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|»›·•]|\s[>/]\s"
_MENU_ENTRY_PATTERN = r"(?i)^\W*(home|menu|log ?in|sign (in|up)|next|previous|back to top|read more|skip to \w+( \w+)?)\W*$"
# Phrases typical of legal notices, consent banners and placeholder text.
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|licensed under|general public license|privacy policy|cookie policy|terms of (use|service)"
    r"|uses? cookies|enable javascript|lorem ipsum|subscribe to our|©"
)
_MAX_BOILERPLATE_LENGTH = 200


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds. A repeat is an n-gram of `repeat_window` words occurring more than once in a text."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's quality metrics, its `kept` flag, and its `text` with failing lines removed.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` describe the original text, and
    `base_failed` is true if it is too short or too repetitive. `n_<rule>_lines` counts the lines removed by each
    rule, and `lost_chars` counts their non-whitespace characters. A document is `kept` unless it fails the base check
    or loses more than `max_lost_percent` of its non-whitespace characters. Blank lines are preserved.
    """
    text = F.coalesce("text", F.lit(""))
    text_cols = {
        "spaced": _normalise_whitespace(text),
        "lines": F.split(text, "\n"),
        "n_symbols": _count(text, _SYMBOL_PATTERN),
    }
    parsed = with_computed_once(docs.select("doc_id", "text"), text_cols).drop("text")
    classified = with_computed_once(
        parsed,
        {
            "windows": _word_ngrams(F.col("spaced"), rules.repeat_window),
            "word_chars": F.length(F.replace("spaced", F.lit(" "), F.lit(""))),
            "judged": F.zip_with(
                "lines", _flag_duplicate_lines(F.col("lines")), _apply_line_rules
            ),
        },
    )
    failed_lines = F.filter("judged", lambda line: line.fault.isNotNull())
    counts = {
        "n_words": F.length("spaced") - F.col("word_chars"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size(F.filter("judged", lambda line: line.repeated)),
        "n_repeat_words": _count_repeated_ngram_words(
            F.col("windows"), rules.repeat_window
        ),
        "lost_chars": F.length(
            F.regexp_replace(
                F.array_join(failed_lines.text, ""), WHITESPACE_PATTERN, ""
            )
        ),
    }
    with_counts = with_computed_once(
        classified, {name: count.cast("long") for name, count in counts.items()}
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col("lost_chars") <= rules.max_lost_percent * F.col(
        "word_chars"
    )
    return with_counts.select(
        "doc_id",
        *counts,
        *(_count_failed_lines(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        F.array_join(
            F.filter("judged", lambda line: line.fault.isNull()).text, "\n"
        ).alias("text"),
    )


def _apply_line_rules(line: Column, repeated: Column) -> Column:
    """Return a struct of the line's text, its duplicate flag and the first rule it fails, if any."""
    length = F.length(line)
    has_word = line.rlike(WORD_PATTERN)
    is_notice = (length <= _MAX_BOILERPLATE_LENGTH) & line.rlike(_BOILERPLATE_PATTERN)
    is_menu = line.rlike(_MENU_ENTRY_PATTERN) | (
        _count(line, _MENU_SEPARATOR_PATTERN) >= F.greatest(F.lit(2), length / 40)
    )
    is_noisy = ~line.rlike(_SENTENCE_END_PATTERN) | (
        _count(line, _NOISE_PATTERN) >= F.greatest(F.lit(2), length / 40)
    )
    failed_rule = (
        F.when(repeated | is_notice, "boilerplate")
        .when(is_menu, "navigation")
        .when(is_noisy, "punctuation")
    )
    return F.struct(
        line.alias("text"),
        (repeated & has_word).alias("repeated"),
        F.when(has_word, failed_rule).alias("fault"),
    )


def _count_failed_lines(rule: str) -> Column:
    return F.size(F.filter("judged", lambda line: line.fault == rule)).cast("long")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace so that every word is followed by exactly one space."""
    return F.ltrim(
        F.regexp_replace(
            F.concat(text, F.lit(" ")),
            rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))",
            " ",
        )
    )


def _word_ngrams(normalised_text: Column, n: int) -> Column:
    """Return all word n-grams as strings. A regex lookahead per word is far cheaper than a lambda per word."""
    word_pattern = "[^ ]++ "
    return F.regexp_extract_all(
        normalised_text, F.lit(rf"\G(?=({word_pattern * n})){word_pattern}"), 1
    )


def _apply_to_sorted(values: Column, func) -> Column:
    """Apply `func` to the array's sorted (value, index) pairs. Binding them as a lambda argument avoids re-sorting."""
    pairs = F.transform(
        values,
        lambda value, index: F.struct(value.alias("value"), index.alias("place")),
    )
    return F.transform(F.array(F.sort_array(pairs)), func)[0]


def _flag_duplicate_lines(lines: Column) -> Column:
    """Return a boolean array indicating whether each line duplicates an earlier one."""

    def flag_duplicates(pairs: Column) -> Column:
        def flag_pair(pair: Column, rank: Column) -> Column:
            is_duplicate = pair.value.eqNullSafe(F.get(pairs, rank - 1).value)
            return F.struct(pair.place.alias("place"), is_duplicate.alias("again"))

        return F.sort_array(F.transform(pairs, flag_pair)).again

    return _apply_to_sorted(lines, flag_duplicates)


def _count_repeated_ngram_words(ngrams: Column, n: int) -> Column:
    """Count the words covered by any n-gram that occurs more than once."""

    def add_coverage(acc: Column, index: Column) -> Column:
        return F.struct(
            (acc.total + F.least(index - acc.last, F.lit(n))).alias("total"),
            index.alias("last"),
        )

    def count_covered_words(pairs: Column) -> Column:
        def has_duplicate(pair: Column, rank: Column) -> Column:
            return (pair.value == F.get(pairs, rank - 1).value) | (
                pair.value == F.get(pairs, rank + 1).value
            )

        initial = F.struct(F.lit(0).alias("total"), F.lit(-n).alias("last"))
        return F.aggregate(
            F.sort_array(F.filter(pairs, has_duplicate).place), initial, add_coverage
        ).total

    return F.when(F.size(F.array_distinct(ngrams)) == F.size(ngrams), 0).otherwise(
        _apply_to_sorted(ngrams, count_covered_words)
    )
