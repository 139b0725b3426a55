"""Tests for chunk-based line deduplication."""

from itertools import accumulate, pairwise, product

import pytest
import xxhash
from pyspark.sql import functions as F

from skytab.llm import line_dedup, queries
from skytab.llm.corpus import read_corpus_table
from skytab.llm.line_dedup import (
    ChunkingStrategy,
    drop_repeated_chunks,
    find_repeated_chunks,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sorted_tuples,
    words,
)

PASSAGE = generate_text("passage", 600)


def collect_chunks(docs, chunking=ChunkingStrategy()) -> list:
    return sorted(
        docs.select(
            "doc_id", "text", chunking.chunks(F.split("text", "\n")).alias("chunks")
        ).collect()
    )


def reference_passages(word_counts: list[int]) -> set[tuple[int, int]]:
    """Return the shortest line spans exceeding 50 words, forward and backward from each non-blank line."""
    spans = set()
    for i in (i for i, count in enumerate(word_counts) if count):
        for indices in (range(i, len(word_counts)), range(i, -1, -1)):
            totals = accumulate(word_counts[j] for j in indices)
            boundary = next(
                (j for j, total in zip(indices, totals) if total > 50), None
            )
            if boundary is not None:
                spans.add((min(i, boundary), max(i, boundary) + 1))
    return spans


def reference_chunks(lines: list[str]) -> list[tuple[int, int]]:
    """Compute the chunk spans for the default settings without Spark."""
    word_counts = [len(words(line)) for line in lines]
    non_blank = [i for i, count in enumerate(word_counts) if count]
    hashes = [xxhash.xxh64_intdigest(lines[i].encode(), 42) for i in non_blank]
    unsigned = [
        (current << 1 | current >> 63) % 2**64 ^ previous
        for current, previous in zip(hashes, [0, *hashes])
    ]
    rolling = [value - (value >> 63 << 64) for value in unsigned]
    boundaries = [
        non_blank[i]
        for i in range(2, len(non_blank) - 1)
        if rolling[i] < min(rolling[i - 1], rolling[i + 1])
    ]
    chunks = pairwise([0, *boundaries, len(lines)]) if len(non_blank) > 1 else []
    return sorted({*chunks, *reference_passages(word_counts)})


def reference_dedup(docs) -> list[tuple]:
    """Deduplicate in a single pass in doc_id order, tracking previously seen chunks in a set."""
    seen, results = set(), []
    for doc_id, text in sorted(docs.select("doc_id", "text").collect()):
        lines, removed_indices = text.split("\n"), set()
        for start, end in reference_chunks(lines):
            if tuple(lines[start:end]) in seen:
                removed_indices.update(range(start, end))
            seen.add(tuple(lines[start:end]))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, deduped_text, len(lines), len(removed_indices)))
    return sorted_tuples(results)


@pytest.fixture(scope="module")
def sharing(spark):
    return documents(
        spark,
        [
            (
                n,
                f"{generate_text(n, 10 * n + 10)}\n{PASSAGE}\n{generate_text(f'end {n}', 40)}",
            )
            for n in range(70)
        ],
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingStrategy(), ChunkingStrategy(window=3, min_lines=4)]
)
def test_chunks_cover_text_and_are_shift_resistant(spark, chunking):
    original, shifted = collect_chunks(
        documents(spark, [(1, PASSAGE), (2, "a new first line\n" + PASSAGE)]), chunking
    )
    assert [start for start, _ in original.chunks] + [60] == [0] + [
        end for _, end in original.chunks
    ]
    assert (
        min(end - start for start, end in original.chunks) >= chunking.min_lines
        and len(original.chunks) > 4
    )
    expected = {
        (start + 1, end + 1)
        for start, end in original.chunks
        if start >= chunking.window + chunking.min_lines
    }
    assert expected <= set(map(tuple, shifted.chunks))


def test_keeps_shared_passage_only_in_first_document(sharing):
    first, *rest = find_repeated_chunks(sharing).orderBy("doc_id").collect()
    assert PASSAGE in first.text and first.removed == []
    for row in rest:
        assert row.text.startswith(generate_text(row.doc_id, 10 * row.doc_id + 10))
        assert (
            row.text.endswith(generate_text(f"end {row.doc_id}", 40))
            and 48 <= row.n_removed_lines <= 60
        )


def test_hash_collisions_are_resolved_by_content(sharing, monkeypatch):
    monkeypatch.setattr(line_dedup, "_digest", F.size)
    assert sorted_tuples(
        find_repeated_chunks(sharing).drop("removed").collect()
    ) == reference_dedup(sharing)


def test_query_matches_reference(spark, medium):
    expected = reference_dedup(read_corpus_table(spark, medium))
    assert (
        sorted_tuples(
            queries.deduplicated_lines(spark, medium).drop("removed").collect()
        )
        == expected
    )
    assert 0 < sum(row[3] > 0 for row in expected) < len(expected) / 4


def test_keeps_single_and_blank_lines_but_deduplicates_within_document(spark):
    texts = ["same line", "same line", "a\n\n \n", "a\n\n \n", f"{PASSAGE}\n{PASSAGE}"]
    removed_counts = [
        row.n_removed_lines
        for row in sorted(
            find_repeated_chunks(documents(spark, enumerate(texts))).collect()
        )
    ]
    assert removed_counts[:4] == [0] * 4 and 48 <= removed_counts[4] <= 60


def test_removes_isolated_duplicate_line_only_above_fifty_words(spark):
    long_line = generate_text("long line", 51, 51)
    short_line = generate_text("short line", 50, 50)
    docs = documents(
        spark,
        [
            (n, f"top {n}\n{long_line}\nmiddle {n}\n {short_line} \nend {n}")
            for n in range(3)
        ],
    )
    first, *rest = sorted(find_repeated_chunks(docs).collect())
    assert long_line in first.text and first.removed == []
    for n, text, _, n_removed_lines, removed in rest:
        assert (text, n_removed_lines, removed) == (
            f"top {n}\nmiddle {n}\n {short_line} \nend {n}",
            1,
            [(1, 2)],
        )
    assert (
        find_repeated_chunks(docs, ChunkingStrategy(paragraph_words=None))
        .filter("n_removed_lines > 0")
        .isEmpty()
    )


def test_fully_removes_short_duplicate_passage_regardless_of_context(spark):
    shapes = [
        (26, 25),
        (50, 1),
        (30, 30, 5),
        (2, 60, 3),
        (1, 40, 40, 1),
        (20, 20, 20, 2, 2),
        (9,) * 6,
        (20,) * 6,
    ]
    texts, expected = [], []
    for shape in shapes:
        passage = [
            generate_text(f"{shape} {i}", size, size) for i, size in enumerate(shape)
        ]
        for n in range(12):
            above = [f"above {len(texts)} {i}" for i in range(n % 4)]
            below = [f"below {len(texts)} {i}" for i in range(n % 3)]
            texts.append("\n".join(above + passage + below))
            expected.append("\n".join(above + below) if n else texts[-1])
    assert [
        row.text
        for row in sorted(
            find_repeated_chunks(documents(spark, enumerate(texts))).collect()
        )
    ] == expected


def test_overlapping_duplicates_keep_each_line_once(spark):
    passage = generate_text("refrain", 40, 20)
    assert (
        find_repeated_chunks(documents(spark, [(1, "\n".join([passage] * 5))]))
        .first()
        .text
        == passage
    )


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingStrategy(),
        ChunkingStrategy(paragraph_words=None),
        ChunkingStrategy(window=3, min_lines=4),
    ],
)
def test_fully_removes_duplicate_document_with_blank_lines(spark, chunking):
    layouts = product(
        [(20, 30), (8, 5)], ["\n\n", "\r\n\r\n", "\n \n\t\n"], ["", "\n\n"]
    )
    texts = [
        padding
        + separator.join(generate_text(f"{n} {i}", size, size) for i in range(count))
        + padding
        for n, ((count, size), separator, padding) in enumerate(layouts)
    ]
    docs = documents(spark, enumerate(texts * 2))
    assert [
        row.text for row in sorted(find_repeated_chunks(docs, chunking).collect())
    ] == texts + [""] * len(texts)
    assert [
        row.text for row in sorted(drop_repeated_chunks(docs, chunking).collect())
    ] == texts


def test_blank_lines_attach_to_previous_line_without_changing_boundaries(spark):
    original, spaced = collect_chunks(
        documents(spark, [(1, PASSAGE), (2, PASSAGE.replace("\n", "\n\n") + "\n")])
    )
    assert spaced.chunks == [(2 * start, 2 * end) for start, end in original.chunks]


def test_long_lines_in_removed_chunks_are_not_double_counted(spark):
    text = generate_text("copied", 600, 60)
    result = sorted(
        find_repeated_chunks(documents(spark, [(1, text), (2, text)])).collect()
    )
    assert result == [(1, text, 10, 0, []), (2, "", 10, 10, [(0, 10)])]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    unchanged_rows = {row[:2] for row in EDGE_CASE_ROWS if row[0] != 2}
    assert (-8, LONG_TEXT) in unchanged_rows
    assert sorted_tuples(
        find_repeated_chunks(odd_docs).select("doc_id", "text").collect()
    ) == sorted_tuples({*unchanged_rows, (2, "")})
    deduped = drop_repeated_chunks(odd_docs)
    assert deduped.columns == odd_docs.columns
    assert sorted_tuples(deduped.select("doc_id", "text").collect()) == sorted_tuples(
        unchanged_rows
    )
    assert (
        find_repeated_chunks(no_docs).isEmpty()
        and drop_repeated_chunks(no_docs).isEmpty()
    )
