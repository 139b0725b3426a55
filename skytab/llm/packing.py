"""Training batches with minimal padding, built from optimal length buckets and a per-batch token budget."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.llm.corpus import sanitize_text
from skytab.llm.kernels import make_arrow_udf
from skytab.llm.tokenizer import Tokenizer
from skytab.operators.ordering import with_random_row_number
from skytab.runtime import collect_small, create_small_table, stage_as_parquet

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize each text into sequences of at most `max_length` tokens.

    Returns `doc_id`, `piece`, `token_start`, `n_tokens` and `tokens`, which holds the token ids as little-endian
    unsigned integers of `tokenizer.id_bytes` bytes. Long texts are split without truncation, null or empty texts
    produce no rows, and duplicate rows each produce their own sequences.
    """
    id_bytes = tokenizer.id_bytes

    def tokenize(text: str) -> list[bytes]:
        ids = np.asarray(tokenizer.encode(text), f"<u{id_bytes}")
        return [
            ids[start : start + max_length].tobytes()
            for start in range(0, len(ids), max_length)
        ]

    tokenize_udf = make_arrow_udf(docs.sparkSession, tokenize, "array<binary>")
    return docs.select(
        "doc_id", F.posexplode(tokenize_udf(sanitize_text())).alias("piece", "tokens")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS token_start",
        f"length(tokens) div {id_bytes} AS n_tokens",
        "tokens",
    )


def _add_bucket(
    costs: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one dynamic programming step, returning the minimum costs with one more bucket and that bucket's starts.

    `costs[i]` is the minimum padded token count for the first i lengths. The optimal start is non-decreasing in
    the end index, so divide and conquer applies: solving the middle end index splits both search ranges.
    """
    min_costs = np.zeros_like(costs)
    starts = np.zeros_like(costs)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        end_lo, end_hi, start_lo, start_hi = stack.pop()
        if end_lo <= end_hi:
            end = (end_lo + end_hi) // 2
            candidates = slice(start_lo, min(start_hi + 1, end))
            totals = costs[candidates] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[candidates]
            )
            min_costs[end], starts[end] = totals.min(), start_lo + totals.argmin()
            stack += [
                (end_lo, end - 1, start_lo, starts[end]),
                (end + 1, end_hi, starts[end], start_hi),
            ]
    return min_costs, starts


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending boundaries that minimize the cost of padding each sequence to the next one."""
    if buckets < 1:
        raise ValueError("At least one bucket is needed.")
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    costs = cum_counts * np.append(0, lengths)
    backpointers = [np.zeros_like(cum_counts)]
    for _ in range(buckets - 1):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _build_bucket_lookup(
    histogram: Mapping[int, int], buckets: int, token_budget: int
) -> list[tuple]:
    """Map each sequence length to its bucket, padded length, batch size and the bucket's first batch id."""
    rows, first_batch, prev_boundary = [], 0, 0
    for bucket, boundary in enumerate(optimal_boundaries(histogram, buckets)):
        lengths, batch_size = [
            length for length in histogram if prev_boundary < length <= boundary
        ], token_budget // boundary
        rows += [
            (length, bucket, boundary, batch_size, first_batch) for length in lengths
        ]
        first_batch += math.ceil(
            sum(histogram[length] for length in lengths) / batch_size
        )
        prev_boundary = boundary
    return rows


def assign_token_budget_batches(
    sequences: DataFrame,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 42,
) -> DataFrame:
    """Assign each row a `bucket`, `padded_length`, `batch_id` and `slot` within the batch, based on `n_tokens`.

    A padded batch never exceeds the budget, and only a bucket's last batch can be partial. Rows are distributed
    by a hash of the seed and their input position, which scatters duplicates and spreads a bucket of any size
    across tasks. Rows with null or zero length are dropped, a row longer than the budget raises `ValueError`,
    and input columns with the same names as the four new ones are replaced.
    """
    rows = sequences.select(
        F.struct("*").alias("row"),
        "n_tokens",
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = stage_as_parquet(rows).filter("n_tokens > 0")
    length_counts = rows.groupBy(
        F.least("n_tokens", F.lit(token_budget + 1)).alias("length")
    ).count()
    histogram = {
        row["length"]: row["count"]
        for row in collect_small(length_counts, "lengths", token_budget + 1)
    }
    if max(histogram, default=0) > token_budget:
        raise ValueError(
            f"A sequence is longer than the budget of {token_budget} tokens; cut it into pieces first."
        )

    bucket_lookup = create_small_table(
        sequences.sparkSession,
        _build_bucket_lookup(histogram, buckets, token_budget),
        "n_tokens bigint, bucket int, padded_length bigint, batch_rows bigint, first_batch bigint",
    )
    numbered = with_random_row_number(
        rows.join(F.broadcast(bucket_lookup), "n_tokens"), ["bucket"], ["serial"], seed
    )
    batch_cols = {
        "bucket": F.col("bucket"),
        "padded_length": F.col("padded_length"),
        "batch_id": F.expr("first_batch + place div batch_rows"),
        "slot": F.expr("place % batch_rows"),
    }
    input_cols = (
        F.col("row")[name].alias(name)
        for name in sequences.columns
        if name.lower() not in batch_cols
    )
    return numbered.select(
        *input_cols, *(value.alias(name) for name, value in batch_cols.items())
    )


def build_padded_batches(
    sequences: DataFrame, tokenizer: Tokenizer, pad_id: int = 0
) -> DataFrame:
    """Build one training row per batch from `tokenize_documents` output batched by `assign_token_budget_batches`.

    `input_ids` is a matrix with one row of `padded_length` ids per slot, encoded like `tokens`. The `sequences`
    column lists each row's `doc_id`, `token_start` and `n_tokens`; rows are right-padded with `pad_id`. The token
    budget bounds the data a task collects per batch. Other columns are ignored, and empty input yields no batches.
    """
    pad_hex = pad_id.to_bytes(tokenizer.id_bytes, "little").hex()
    padded_expr = (
        f"rpad(tokens, int(padded_length) * {tokenizer.id_bytes}, X'{pad_hex}')"
    )
    return (
        sequences.repartition("batch_id")
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "doc_id", "token_start", "n_tokens"))
            ).alias("sequences"),
            F.expr(f"listagg({padded_expr}) WITHIN GROUP (ORDER BY slot) AS input_ids"),
        )
    )
