"""What the trained text classifiers share: held-out rows, bounded samples and scoring of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts turned into Python objects at once.
ROWS = 256


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for the one row in ``parts`` that no label may be learnt from, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """text and label (0 or 1) of at most ``rows`` labelled documents, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(rows)
    )
    # At most ``rows`` pairs of numbers, whatever the corpus holds.
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", "label")


def scored(texts: Column, score: Callable[[], Callable[[str | None], float]], docs: DataFrame) -> Column:
    """The score of each whole text; ``score`` makes the scoring function once for each task."""
    shared = docs.sparkSession.sparkContext.broadcast(score)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = shared.value()
        for batch in batches:
            found = []
            for start in range(0, len(batch), ROWS):
                found += [one(text) for text in batch.slice(start, ROWS).to_pylist()]
            yield pa.array(found, pa.float64())

    return run(texts)
