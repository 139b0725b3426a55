"""Tests for text statistics and the decision lists learned from them."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd

from skytab.llm import queries
from skytab.llm.decision_lists import Condition, DecisionList, learn_decision_list
from skytab.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from skytab.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sorted_tuples,
    words,
)
from tests.support import data_dir, load

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(doc_id, text, *_) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference(spark, odd_docs):
    rng = random.Random(1)
    unique_words = [f"w{number}" for number in range(60)]
    texts = [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r", "é"], k=size))
        for size in range(120)
    ]
    texts += [
        "a a a",
        "a a a a",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
    ]
    texts += [
        " ".join(unique_words + unique_words[:20]),
        " ".join(unique_words + unique_words[:21]),
    ]
    result = (
        text_statistics(documents(spark, enumerate(texts)))
        .select(BASE_COLUMNS)
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, result)) == [
        reference_statistics(*row) for row in enumerate(texts)
    ]
    assert [row.base_failed for row in result[-4:]] == [True, False, False, True]
    edge_case_result = text_statistics(odd_docs).select(BASE_COLUMNS).collect()
    assert sorted_tuples(edge_case_result) == sorted_tuples(
        reference_statistics(*row) for row in EDGE_CASE_ROWS
    )


def test_recovers_known_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame(
        rng.integers(10, size=(6000, 3)), columns=["a", "b", "c"]
    ).reset_index(names="doc_id")
    is_bad = ((rows.a > 6) & (rows.b <= 2)) | (rows.c > 8)
    examples = spark.createDataFrame(
        rows.assign(bad=is_bad, good=is_bad == (rng.random(6000) < 0.03))
    )
    decision_list = learn_decision_list(examples, ["a", "b", "c"])
    expected_rules = [
        {Condition("c", ">", 8.5)},
        {Condition("a", ">", 6.5), Condition("b", "<=", 2.5)},
    ]
    assert sorted(map(set, decision_list.rules), key=len) == expected_rules
    assert examples.where(
        decision_list.first_match().isNotNull() != examples.bad
    ).isEmpty()


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("a", ">", 5.0),),
            (Condition("a", ">", 1.0), Condition("b", "<=", 0.0)),
        )
    )
    result = create_small_table(
        spark, [(9, 0), (2, 0), (2, 1), (None, 0)], "a int, b int"
    ).select(rules.first_match())
    assert [row[0] for row in result.collect()] == [
        "`a` > 5.0D",
        "`a` > 1.0D AND `b` <= 0.0D",
        None,
        None,
    ]


def test_query_filters_held_out_documents_by_quality(spark):
    data_path = data_dir("sf0.1")
    result = queries.quality_rule_verdicts(spark, data_path).toPandas()
    expected = (
        reference_statistics(*row)
        for row in load(data_path, "documents").itertuples(index=False)
    )
    assert sorted_tuples(result[BASE_COLUMNS].itertuples(index=False)) == sorted_tuples(
        expected
    )
    assert not result.kept[result.base_failed].any()
    test_set = result.merge(load(data_path, "labels")).query("not base_failed")
    test_set = test_set[
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in test_set.doc_id]
    ]
    assert (
        (test_set.kept == test_set.quality).groupby(test_set.quality).mean()
        >= [0.97, 0.995]
    ).all()


def test_plan_has_no_python_udfs_or_shuffles(odd_docs, capsys):
    apply_quality_rules(
        text_statistics(odd_docs), DecisionList(((Condition("n_words", ">", 1.0),),))
    ).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_applies_only_base_rules_without_usable_labels(spark, odd_docs, no_docs):
    labels = create_small_table(
        spark,
        [(1, 0), (1, 1), (2, None), (None, 0), (-8, 0)],
        "doc_id bigint, quality int",
    )
    identical_docs = documents(
        spark, [(doc_id, generate_text(1, 60)) for doc_id in (1, 2, -8)]
    )
    for docs in (odd_docs, identical_docs, no_docs):
        statistics = text_statistics(docs)
        rules = learn_quality_rules(statistics, labels)
        assert (
            rules.rules == ()
            and apply_quality_rules(statistics, rules)
            .where("kept = base_failed")
            .isEmpty()
        )
