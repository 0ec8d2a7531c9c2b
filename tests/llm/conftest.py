from __future__ import annotations

import pytest


@pytest.fixture
def docs_of(spark):
    """Documents with the given texts, numbered from 0."""

    def build(texts: list, first: int = 0):
        rows = [(first + i, text, "en", "made-up", len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
