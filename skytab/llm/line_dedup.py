"""Corpus-wide deduplication of repeated line ranges using content-defined chunking.

A rolling hash is computed over the line hashes, and each local minimum starts a chunk. Boundaries depend
only on nearby lines, so the interior of a passage is chunked the same way wherever it appears. Chunks with
matching hashes are only duplicate candidates and are verified by comparing their bytes.

Boundaries in a short passage, or near the edges of a long one, depend on the surrounding text. To cover a passage
in any context, the shortest line ranges that exceed the passage word threshold are added as overlapping chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytab.llm.corpus import (
    WORD_PATTERN,
    deduplicate_rows,
    bind_once,
    row_key,
    sanitize_text,
    split_words,
)
from skytab.operators.joins import salted_join
from skytab.runtime import stage_as_parquet


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _chunk(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _line_numbers(chunk: Column) -> Column:
    return F.sequence(chunk["start"], chunk["end"] - 1)


def _slice_by_chunk(values: Column, chunk: Column) -> Column:
    # Unlike `slice`, this doesn't copy the whole array for every chunk.
    return F.transform(_line_numbers(chunk), lambda line_no: values[line_no])


def _drop_equal_neighbors(chunks: Column, *offsets: int) -> Column:
    """Sort the chunks and drop those equal to a neighbor at any of the given offsets."""

    # On structs, `array_distinct` and `array_except` compare all pairs.
    def filter_sorted(sorted_chunks: Column) -> Column:
        def differs_from_neighbors(chunk: Column, i: Column) -> Column:
            return reduce(
                and_,
                (
                    ~F.get(sorted_chunks, i + offset).eqNullSafe(chunk)
                    for offset in offsets
                ),
            )

        return F.filter(sorted_chunks, differs_from_neighbors)

    return bind_once(F.sort_array(chunks), filter_sorted)


def _distinct_chunks(chunks: Column) -> Column:
    return _drop_equal_neighbors(chunks, -1)


def _subtract_chunks(chunks: Column, subset: Column) -> Column:
    return _drop_equal_neighbors(F.concat(chunks, subset), -1, 1)


def _merge_chunks(chunks: Column) -> Column:
    """Merge overlapping and adjacent chunks into sorted line ranges."""

    def to_ranges(line_nos: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            return F.filter(
                line_nos,
                lambda line_no, i: ~F.get(line_nos, i + offset).eqNullSafe(
                    line_no + offset
                ),
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: _chunk(first, last + 1),
        )

    return bind_once(
        F.sort_array(F.array_distinct(F.flatten(F.transform(chunks, _line_numbers)))),
        to_ranges,
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))


def _digest(lines: Column) -> Column:
    return F.xxhash64(lines)


@dataclass(frozen=True)
class ChunkingStrategy:
    """Defines how texts are split into chunks.

    Only lines containing a word are counted; blank lines attach to the previous line, or to the first chunk if they
    lead the text. The rolling hash spans `window` lines. Chunks have at least `min_lines` lines, average about
    `2 * min_lines - 1`, and partition any text with at least `min_lines` lines. A repeated range of one or more lines
    with over `paragraph_words` words is removed regardless of chunk boundaries; None disables this.
    """

    window: int = 2
    min_lines: int = 2
    paragraph_words: int | None = 50

    def __post_init__(self) -> None:
        if self.window < 1 or self.min_lines < 2:
            raise ValueError(
                "The window needs one line or more, and a chunk two or more."
            )
        if self.paragraph_words is not None and self.paragraph_words < 0:
            raise ValueError("A paragraph's number of words can't be negative.")

    def _rolling_hashes(self, hashes: Column) -> Column:
        def window_hash(_: Column, i: Column) -> Column:
            lagged_hashes = (
                F.coalesce(F.get(hashes, i - lag), F.lit(0))
                for lag in range(self.window)
            )
            return reduce(
                lambda acc, line_hash: _rotate_left(acc, 1).bitwiseXOR(line_hash),
                lagged_hashes,
            )

        return F.transform(hashes, window_hash)

    def _starts(self, hashes: Column) -> Column:
        def is_chunk_start(i: Column) -> Column:
            offsets = [
                offset for offset in range(1 - self.min_lines, self.min_lines) if offset
            ]
            neighbor_min = F.least(*(F.get(hashes, i + offset) for offset in offsets))
            meets_min_lines = i.between(self.min_lines, F.size(hashes) - self.min_lines)
            return (i == 0) | (meets_min_lines & (hashes[i] < neighbor_min))

        return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), is_chunk_start)

    def chunks(self, lines: Column) -> Column:
        """Split lines into multi-line chunks, each with an inclusive `start` and exclusive `end` line number."""

        def from_starts(starts: Column) -> Column:
            def build_chunk(start: Column, i: Column) -> Column:
                return _chunk(start, F.coalesce(F.get(starts, i + 1), F.size(lines)))

            return F.transform(starts, build_chunk)

        def split_into_chunks(line_nos: Column) -> Column:
            hashes = bind_once(
                F.transform(line_nos, lambda line_no: F.xxhash64(lines[line_no])),
                self._rolling_hashes,
            )
            start_indices = bind_once(hashes, self._starts)
            starts = F.transform(
                start_indices, lambda i: F.when(i > 0, line_nos[i]).otherwise(0)
            )
            return F.when(
                F.size(line_nos) >= self.min_lines, bind_once(starts, from_starts)
            ).otherwise(F.array())

        nonblank_line_nos = F.transform(
            lines, lambda line, line_no: F.when(line.rlike(WORD_PATTERN), line_no)
        )
        return bind_once(
            F.filter(nonblank_line_nos, lambda line_no: line_no.isNotNull()),
            split_into_chunks,
        )

    def passages(self, lines: Column) -> Column:
        """Return the shortest ranges of over `paragraph_words` words starting at, and ending at, each non-blank line.

        Both kinds are needed to cover every longer range through its last line. A range of both kinds may appear twice.
        """
        if self.paragraph_words is None:
            return F.array()
        word_offset = self.paragraph_words

        def find_ranges(word_to_line: Column) -> Column:
            def build_range(first_line: Column, word_index: Column) -> Column:
                last_line = F.get(word_to_line, word_index + word_offset)
                starts_line = ~F.get(word_to_line, word_index - 1).eqNullSafe(
                    first_line
                )
                ends_line = ~F.get(
                    word_to_line, word_index + (word_offset + 1)
                ).eqNullSafe(last_line)
                return F.when(
                    (starts_line | ends_line) & last_line.isNotNull(),
                    _chunk(first_line, last_line + 1),
                )

            return F.filter(
                F.transform(word_to_line, build_range), lambda chunk: chunk.isNotNull()
            )

        word_line_nos = F.transform(
            lines,
            lambda line, line_no: F.array_repeat(line_no, F.size(split_words(line))),
        )
        return bind_once(F.flatten(word_line_nos), find_ranges)


def _find_duplicate_candidates(
    docs: DataFrame, chunking: ChunkingStrategy
) -> DataFrame:
    """Return, per row `key`, the `chunks` whose digest occurs more than once in the corpus, without shuffling text."""

    def hash_chunks(lines: Column) -> Column:
        return F.transform(
            _distinct_chunks(
                F.concat(chunking.chunks(lines), chunking.passages(lines))
            ),
            lambda chunk: F.struct(
                chunk.alias("chunk"),
                _digest(_slice_by_chunk(lines, chunk)).alias("digest"),
            ),
        )

    keyed_docs = docs.select(row_key(docs), "text")
    chunks = stage_as_parquet(
        keyed_docs.select(
            "key", F.inline(bind_once(_split_lines(sanitize_text()), hash_chunks))
        )
    )
    duplicate_digests = chunks.groupBy("digest").count().filter("count > 1")
    candidates = salted_join(
        chunks, duplicate_digests, ["digest"], "left_semi", spread_by=["key"]
    )
    return candidates.groupBy("key").agg(F.collect_set("chunk").alias("chunks"))


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Return, per row `key`, the `originals`: candidate chunks that are the first occurrence of their exact bytes."""

    def attach_content(lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda chunk: F.struct(
                chunk.alias("chunk"),
                F.array_join(_slice_by_chunk(lines, chunk), "\n").alias("content"),
            ),
        )

    return (
        candidates.select(
            "key",
            F.inline(
                bind_once(_split_lines(sanitize_text("row.text")), attach_content)
            ),
        )
        .groupBy(F.col("content").cast("binary"))
        .agg(F.min(F.struct("key", "chunk")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.chunk").alias("originals"))
    )


def _rewrite_documents(docs: DataFrame, chunking: ChunkingStrategy) -> DataFrame:
    """Return each distinct `row` with its `removed` line ranges and remaining `text`."""
    rows = deduplicate_rows(docs)
    candidates = stage_as_parquet(_find_duplicate_candidates(docs, chunking))
    originals = _find_first_occurrences(rows.join(candidates, "key"))
    duplicates = _subtract_chunks(
        F.coalesce("chunks", F.array()), F.coalesce("originals", F.array())
    )

    def drop_removed_lines(lines: Column) -> Column:
        removed_line_nos = F.flatten(F.transform("removed", _line_numbers))
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = bind_once(
        _split_lines(sanitize_text("row.text")), drop_removed_lines
    )
    return (
        rows.join(candidates.join(originals, "key", "left"), "key", "left")
        .select("row", _merge_chunks(duplicates).alias("removed"))
        .withColumn(
            "text",
            F.when(F.size("removed") > 0, deduplicated_text).otherwise(
                F.col("row.text")
            ),
        )
    )


def find_repeated_chunks(
    docs: DataFrame, chunking: ChunkingStrategy = ChunkingStrategy()
) -> DataFrame:
    """Return each document's `doc_id`, remaining `text`, `n_lines`, `n_removed_lines` and `removed` line ranges.

    Only the first of identical chunks is kept, ordered by id and then line number. This also applies within a document,
    where duplicates may overlap, so the first occurrence of any line is preserved. Lines are split on line feeds and
    numbered from 0. Null texts, empty texts and texts of one short line are unchanged. Exact duplicate rows produce
    a single output row; distinct rows that share an id are ordered by hash.
    """
    return _rewrite_documents(docs, chunking).select(
        "row.doc_id",
        "text",
        F.size(_split_lines(sanitize_text("row.text"))).cast("bigint").alias("n_lines"),
        F.expr(
            "aggregate(removed, 0L, (total, chunk) -> total + chunk.end - chunk.start)"
        ).alias("n_removed_lines"),
        "removed",
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingStrategy = ChunkingStrategy()
) -> DataFrame:
    """Remove the duplicates reported by `find_repeated_chunks`, dropping documents that lose all their words."""
    return (
        _rewrite_documents(docs, chunking)
        .filter((F.size("removed") == 0) | F.col("text").rlike(WORD_PATTERN))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
