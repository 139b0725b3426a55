"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytab.runtime import create_small_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row serial size words bits root first count digest chunks removed originals score piece tokens n_tokens "
    "bucket slot shard order target spans kind value good features host declared_ n_words lines _key_part odd.name"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int | str, num_words: int, words_per_line: int = 10) -> str:
    rng = random.Random(seed)
    syllables = ["an", "er", "lo", "mi", "st", "ur", "ké", "do"]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    docs = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_table(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in docs],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, F.create_map(F.lit("a"), F.lit(1)).alias("tags"))


def sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    (1, generate_text(1, 120), "en", "web"),
    (1, generate_text(1, 120), "en", "web"),
    (1, generate_text("other", 80), "de", "books"),
    (2, generate_text(1, 120), None, None),
    (3, None, "en", "web"),
    (4, "", "en", "web"),
    (5, " \t\r\n\x0b\x0c\n ", "en", ""),
    (6, "one", "fr", "Ünïcode"),
    (
        7,
        "ÄB Cd 😀 日本語\x00 x y\x1cz\x85 <s> </s> <|endoftext|>\r\nend\n",
        "en",
        "books",
    ),
    (-8, LONG_TEXT, "en", "books"),
    (2**62 + 1, "again " * 300, "en", "web"),
    (2**62, "x" * 5000, "en", "web"),
    (None, generate_text("unnamed", 60), "en", "web"),
    (None, None, None, None),
]
