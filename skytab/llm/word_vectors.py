"""Train word vectors with random indexing and pool them into document vectors.

Every word has a sparse random *index vector* with a few +1 and -1 entries. Its embedding is the sum of the
index vectors in all its context windows, computed exactly in one pass over the corpus. Words are hashed to a
fixed number of rows, so the embedding table doesn't grow with the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytab.llm.corpus import sanitize_text
from skytab.llm.kernels import SLAB_LENGTH, aggregate_counts, iter_chunks

# Preserve case and treat runs of symbols as tokens, since both are strong signals of text quality.
_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+|[^\p{L}\p{N}\p{M}\s]+"
_SIGNS = (1, -1, 1, -1)


def _token_hash_buckets(rows: int) -> Column:
    tokens = F.regexp_extract_all(sanitize_text(), F.lit(_TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda token: F.pmod(F.hash(token), F.lit(rows)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class WordVectors:
    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 3 * self.table.shape[1] + 1

    def word_rows(self) -> Column:
        """Return the embedding table row index for each word in the `text` column."""
        return _token_hash_buckets(len(self.table))

    def pooled(self, words: np.ndarray) -> np.ndarray:
        """Pool a document's word vectors into their mean, standard deviation, RMS successive difference and log count."""
        sums = np.zeros((3, self.table.shape[1]))
        for start in range(0, len(words), SLAB_LENGTH):
            overlapping_chunk = self.table[words[start : start + SLAB_LENGTH + 1]]
            vectors = overlapping_chunk[:SLAB_LENGTH]
            diffs = np.diff(overlapping_chunk, axis=0)
            sums += (
                vectors.sum(axis=0),
                np.einsum("ij,ij->j", vectors, vectors),
                np.einsum("ij,ij->j", diffs, diffs),
            )
        mean, mean_square, mean_square_diff = sums / max(len(words), 1)
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        return np.concatenate(
            [mean, std, np.sqrt(mean_square_diff), [np.log1p(len(words))]],
            dtype=np.float32,
        )


def train_word_vectors(
    docs: DataFrame,
    rows: int = 1 << 15,
    dimensions: int = 48,
    window_radius: int = 2,
    seed: int = 42,
) -> WordVectors:
    """Train word vectors on all documents, using context windows of a word and `window_radius` words on each side.

    The mean context vector is subtracted. Rows that no word in the corpus hashes to remain zero.
    """
    nonzero_dims = (
        np.random.default_rng(seed)
        .random((rows, dimensions))
        .argsort(axis=1)[:, : len(_SIGNS)]
    )
    nonzero_dims = np.ascontiguousarray(nonzero_dims.T, np.int32)

    def accumulate_contexts(sums: np.ndarray, words: np.ndarray) -> None:
        for chunk in iter_chunks(
            np.pad(words, window_radius, constant_values=-1), 2 * window_radius
        ):
            windows = np.lib.stride_tricks.sliding_window_view(
                chunk, len(chunk) - 2 * window_radius
            )
            is_word = windows >= 0
            center_offsets = np.broadcast_to(
                windows[window_radius] * dimensions, windows.shape
            )[is_word]
            neighbors = windows[is_word]
            for sign, dims in zip(_SIGNS, nonzero_dims):
                np.add.at(sums.ravel(), center_offsets + dims[neighbors], sign)

    contexts = _l2_normalize(
        aggregate_counts(
            docs.select(_token_hash_buckets(rows)),
            (rows, dimensions),
            accumulate_contexts,
        )
    )
    is_observed = contexts.any(axis=1, keepdims=True)
    mean_context = contexts.sum(axis=0) / max(is_observed.sum(), 1)
    return WordVectors(
        _l2_normalize(contexts - is_observed * mean_context).astype(np.float32)
    )
