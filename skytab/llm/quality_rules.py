"""Rule-based quality filtering on text statistics: two fixed rules followed by a learned decision list.

Uses only built-in Spark functions. Statistics are computed per row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytab.llm.corpus import (
    WORD_PATTERN,
    get_consistent_labels,
    bind_once,
    sanitize_text,
    split_words,
)
from skytab.llm.decision_lists import DecisionList, RuleSettings, learn_decision_list
from skytab.operators.joins import salted_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WINDOW_WORDS = 3
_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_punctuation": r"[!-/:-@\[-`{-~]",
}
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
FEATURES = (*_RATIOS, "n_words")


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Items must sort primarily by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(F.sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into one integer, with its hash in the high bits and its position in the low bits.
    Sorting these yields a small set of duplicate candidates, which are verified by comparing their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - _WINDOW_WORDS, F.lit(0)))
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*ngram_at(start)).cast("bigint"), 32) + start,
    )
    candidates = F.transform(
        _find_duplicates(packed_keys, lambda packed_key: F.shiftright(packed_key, 32)),
        unpack_ngram,
    )
    duplicates = _find_duplicates(candidates, lambda ngram: ngram["words"])
    positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def text_statistics(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return each row's `doc_id`, text counts, `FEATURES` and `base_failed` flag.

    A text fails if it has too few words, or too many within repeated word trigrams. Characters are counted as code
    points, and lines without a word are ignored. Null or empty texts have all-zero statistics and therefore fail.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _COUNTED_CHARACTERS.items()
        },
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind_once(words, _count_repeated_words),
        "n_distinct_words": F.size(F.array_distinct(words)),
    }
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .withColumns(
            {
                "words": split_words(text),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .select(
            "doc_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .selectExpr(
            "*",
            *(
                f"{numerator} / greatest({denominator}, 1) AS {name}"
                for name, (numerator, denominator) in _RATIOS.items()
            ),
            f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed",
        )
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DecisionList:
    """Learn a decision list from all labelled `text_statistics` rows that pass the fixed rules.

    `labels` maps `doc_id` to a `quality` of 0 or 1; null and conflicting labels are ignored.
    """
    passing = statistics.filter("NOT base_failed").select("doc_id", *FEATURES)
    return learn_decision_list(
        salted_join(passing, get_consistent_labels(labels), ["doc_id"]),
        FEATURES,
        settings,
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add a `kept` flag and the first learned `rule` that rejects the text, if any, to `text_statistics` output."""
    with_rule = statistics.withColumn("rule", rules.first_match())
    return with_rule.withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
