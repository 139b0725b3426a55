from __future__ import annotations

import pytest

from skytab.runtime import stage_as_parquet
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return stage_as_parquet(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return stage_as_parquet(documents(spark, []))
