from __future__ import annotations

import os

import pytest

from fleetshift.llm.jobs import bpe_tokenizer


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    return bpe_tokenizer()


@pytest.fixture
def docs(spark):
    """Make a table of documents whose other columns clash with names the operators use."""
    def make(rows: list[tuple]):
        return spark.createDataFrame([(i, t, None, "x", -1) for i, t in rows],
                                     "doc_id long, text string, node string, score string, n_chars long")
    return make


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
