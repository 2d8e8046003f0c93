"""Every corpus operator on an empty table, and on one whose columns have the operators' own names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteolake.llm import (
    phrases,
    pieces,
    text_quality,
    token_counts,
)
from tests.llm.test_text import documents

NAMES = ["_text", "_lines", "_size", "_measures", "_letters", "key", "id", "n", "line", "bucket", "score", "runs"]
TEXTS = ["one two three four five six seven\nand a line that comes twice in the table", None, "", "and a line that comes twice in the table"]


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


def test_labels_without_documents_teach_nothing(spark):
    docs = documents(spark, TEXTS)
    assert text_quality.fit_quality(docs.limit(0), labels(docs)) is None
