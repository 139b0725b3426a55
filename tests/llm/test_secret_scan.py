"""Tests for secret scanning. All credentials in this file are synthetic."""

import hashlib
import itertools
import random
import re
import string

import pytest

from skytab.llm import queries
from skytab.llm.automata import infer_automaton
from skytab.llm.specimens import generate_synthetic_credentials
from tests.llm.support import documents
from tests.support import load

SECRET_FORMATS = {
    "deploy": ("dpl_", string.ascii_letters + string.digits, 30),
    "ticket": ("TKT-", string.ascii_uppercase + "234567", 16),
}


def make_fake_secret(kind: str, seed: int) -> str:
    prefix, alphabet, length = SECRET_FORMATS[kind]
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_fixed_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted(spans)
    ]


def assert_fixed_spans(rows, texts) -> None:
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_fixed_spans(texts[row.doc_id] or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        kinds = [span.split(":")[0] for span in expected]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("format_")
        ] == expected


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    automaton = infer_automaton(make_fake_secret("ticket", seed) for seed in range(300))
    unseen = make_fake_secret("ticket", 1000)
    assert 5 <= len(automaton.steps) <= 8
    assert automaton.bits(unseen) == pytest.approx(16 * 5, abs=10)
    assert automaton.bits(unseen[::-1]) > automaton.bits(
        unseen
    ) + 50 and automaton.bits("é") == float("inf")
    for transitions in automaton.steps:
        assert sum(2**-cost for cost, _ in transitions.values()) == pytest.approx(1)


def test_states_with_different_suffixes_are_not_merged():
    automaton = infer_automaton(["ax1", "bx2"] * 100)
    assert (
        automaton.bits("ax1") == pytest.approx(1, abs=0.1) and automaton.bits("ax2") > 8
    )


def test_cost_becomes_infinite_only_above_limit():
    automaton = infer_automaton(["ab1", "ab2", "ab3"])
    cost = automaton.bits("ab4")
    assert automaton.bits("ab4", cost) == cost and automaton.bits(
        "ab4", cost - 0.01
    ) == float("inf")


@pytest.mark.parametrize("seed", range(4))
def test_prefix_is_preserved_with_long_random_suffixes(seed):
    for credentials in generate_synthetic_credentials(seed=seed).values():
        automaton = infer_automaton(credentials)
        assert (
            automaton.bits(credentials[0][::-1]) > automaton.bits(credentials[0]) + 100
        )
