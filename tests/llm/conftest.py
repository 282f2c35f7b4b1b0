"""Documents that the tests of the corpus operators share."""

from __future__ import annotations

import os

import pytest

from llm_texts import ODD_TEXTS, words


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, long and repeated texts, repeated ids, and clashing extra columns."""
    rows = [(k, t, "en" if k % 3 else None, f"site{k % 2}", k, "x") for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[9], (None, "no id " + words(80, 9), None, None, None, None), (None, None, None, None, None, None)]
    kind = "doc_id bigint, text string, lang string, source string, score bigint, `row` string"
    return spark.createDataFrame(rows, kind).repartition(3)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("set TOKENIZER_DIR to the folder with tokenizer files")
    return os.path.join(folder, "byte_bpe_50k.json")
