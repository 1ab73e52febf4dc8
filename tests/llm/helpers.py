"""Tables of made-up texts for the corpus operators' tests."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """A documents table of (doc_id, text) pairs."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(k, t, "en" if k and k % 2 else None, f"s{(k or 0) % 3}", None if t is None else len(t)) for k, t in pairs]
    return spark.createDataFrame(rows, DOCUMENTS)


def folder(**tables: DataFrame) -> str:
    """Write tables the way the jobs read them and return their folder."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, table in tables.items():
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def words(seed: int, count: int, vocabulary: int = 5000) -> str:
    """Made-up words."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(count))
