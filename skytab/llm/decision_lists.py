"""Learn an ordered list of interpretable rejection rules by sequential covering, using only Spark aggregations.

As in incremental reduced-error pruning (IREP), a rule is grown on two thirds of the rows, one threshold at a
time, and pruned on the other third. The rows it covers are then removed and the next rule is learned. Each
step is one aggregation over all remaining rows, and only its histogram is collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skytab.functions.expressions import all_finite, array_of, quoted
from skytab.runtime import checkpointed, task_count

# Bin width is about 6% of the value (1/16,000 near zero), giving a few hundred bins per feature with no fitting pass.
_BIN_EXPR = "floor(asinh(value * 1000) * 16)"
_TASK_ROWS = 20_000, 2_000_000


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{quoted(self.feature)} {self.comparison} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule)) or "true"


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Return the SQL text of the first rule that rejects a row, or null. Null features match no condition."""
        matched_rule = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            matched_rule = matched_rule.when(
                F.expr(_rule_to_sql(rule)), _rule_to_sql(rule)
            )
        return matched_rule


@dataclass(frozen=True)
class RuleSettings:
    """Acceptance criteria for rules. Learning stops at the first rule that fails them.

    A rule has at most `max_conditions` conditions. It must cover at least two bad rows and a `min_support`
    fraction of all bad rows, and at least a `min_precision` fraction of the rows it covers must be bad.
    """

    max_conditions: int = 4
    min_precision: float = 0.8
    min_support: float = 0.01


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of `low` and `high`, rounded to as few significant digits as possible."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _score_conditions(
    feature: str, bins: Sequence[Row]
) -> Iterator[tuple[tuple[float, int], Condition]]:
    """Yield positive-gain `<=` and `>` conditions between adjacent bins, scored by (information gain, gap width)."""
    total_bad = sum(entry.bad for entry in bins)
    total_rows = sum(entry.rows for entry in bins)
    bad_below = rows_below = 0
    for lower, upper in itertools.pairwise(bins):
        bad_below = bad_below + lower.bad
        rows_below = rows_below + lower.rows
        for op, bad, rows in (
            ("<=", bad_below, rows_below),
            (">", total_bad - bad_below, total_rows - rows_below),
        ):
            if bad * total_rows > total_bad * rows:
                gain = bad * math.log2(bad * total_rows / (total_bad * rows))
                threshold = _rounded_midpoint(lower.high, upper.low)
                yield (gain, upper.bin - lower.bin), Condition(feature, op, threshold)


def _find_best_condition(
    covered_df: DataFrame, features: Sequence[str]
) -> Condition | None:
    values = array_of(f"double({quoted(name)})" for name in features)
    histogram = (
        covered_df.selectExpr("_bad", f"posexplode({values}) AS (feature, value)")
        .groupBy("feature", F.expr(_BIN_EXPR).alias("bin"))
        .agg(
            *map(
                F.expr,
                [
                    "count_if(_bad) AS bad",
                    "count(*) AS rows",
                    "min(value) AS low",
                    "max(value) AS high",
                ],
            )
        )
    )
    by_feature = itertools.groupby(
        sorted(histogram.collect()), key=lambda entry: entry.feature
    )
    scored = [
        candidate
        for index, bins in by_feature
        for candidate in _score_conditions(features[index], list(bins))
    ]
    return max(scored, key=lambda candidate: candidate[0])[1] if scored else None


def _grow_rule(df: DataFrame, features: Sequence[str], max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and (
        condition := _find_best_condition(df.filter(_rule_to_sql(rule)), features)
    ):
        rule += (condition,)
    return rule


def _prune_rule(rule: Rule, df: DataFrame) -> tuple[Rule, int, int]:
    """Prune a rule to its shortest prefix with the best accuracy on the pruning set.

    Returns the pruned rule and the counts of bad rows and total rows it covers in `df`.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    agg_exprs = (
        f"struct(sum(IF(_pruning AND {clause}, IF(_bad, 1, -1), 0)), count_if(_bad AND {clause}), count_if({clause}))"
        for clause in map(_rule_to_sql, prefixes)
    )
    best, (_, num_bad, num_covered) = max(
        zip(prefixes, df.selectExpr(*agg_exprs).first()), key=lambda pair: pair[1][0]
    )
    return best, num_bad, num_covered


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    settings: RuleSettings = RuleSettings(),
    seed: int = 42,
) -> DecisionList:
    """Learn rules that reject the `examples` where `good` is false. A hash of `doc_id` selects the pruning set.

    Examples with a missing label or feature are ignored. The list is empty unless both classes are present.
    """
    labeled_df = checkpointed(
        examples.filter(f"good IS NOT NULL AND {all_finite(features)}").selectExpr(
            *map(quoted, features),
            "NOT good AS _bad",
            f"pmod(xxhash64({seed}, doc_id), 3) = 0 AS _pruning",
        )
    )
    total_rows, total_bad = labeled_df.selectExpr("count(*)", "count_if(_bad)").first()
    remaining_df = labeled_df.coalesce(
        task_count(examples.sparkSession, total_rows, *_TASK_ROWS)
    )
    rules = []
    while rule := _grow_rule(
        remaining_df.filter("NOT _pruning"), features, settings.max_conditions
    ):
        rule, num_bad, num_covered = _prune_rule(rule, remaining_df)
        if num_bad < max(
            2, settings.min_support * total_bad, settings.min_precision * num_covered
        ):
            break
        rules.append(rule)
        remaining_df = remaining_df.filter(f"NOT ({_rule_to_sql(rule)})")
    return DecisionList(tuple(rules))
