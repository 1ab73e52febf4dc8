"""Toxicity of texts by a factorization machine over hashed terms.

A text is the set of its words and of the beginnings of its longer words,
each hashed to one of a fixed number of places; no term is left out. Besides a weight for each term, the machine learns a
short vector for each; two terms that occur together add the product of their
vectors, so an insult can count for more beside the mention of a group than
either does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.labelled import held_out, labelled_sample, scored
from strata.llm.words import WordTable, folded_words, slices
from strata.sources.tables import read_table

# Labelled texts that a fit uses at most.
SAMPLE = 20_000
# Places that terms hash to, whatever the corpus holds, and the length of each one's vector.
PLACES = 2**18
FACTORS = 4
# Words whose places a task remembers: some 30 MB.
REMEMBERED = 100_000
# The least score of a text that counts as toxic.
THRESHOLD = 0.7
BEGINNINGS = (4, 5, 6, 7, 8)
MARKS = b".,;:!?\"'()[]{}<>*_-#%&$|"


def word_places(word: bytes) -> tuple[int, ...]:
    """Where a lower-case word without the marks around it, and its first letters, lie in the fixed space."""
    text = word.strip(MARKS).decode("utf-8", "surrogatepass")
    parts = [text, *(f"{text[:n]}-" for n in BEGINNINGS if len(text) > n)] if text else []
    return tuple(xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) % PLACES for p in parts)


class TermPlaces:
    """The places of a text's terms in the fixed space, as a sorted array."""

    def __init__(self):
        self.table = WordTable(word_places, REMEMBERED)

    def __call__(self, text: str | None) -> np.ndarray:
        found = set().union(*map(self.table.__getitem__, set(folded_words(text))))
        return np.sort(np.fromiter(found, np.int32, len(found)))


@dataclass
class FactorizationMachine:
    """One weight and one vector for each place that a term can hash to."""

    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, at: np.ndarray) -> float:
        """The probability that a text holding the terms at these places is toxic."""
        return chance(self.bias, self.weights[at], self.vectors[at])


def chance(bias: float, weights: np.ndarray, vectors: np.ndarray) -> float:
    """The machine's probability, from the weights and vectors of a text's terms."""
    total = vectors.sum(axis=0)
    margin = bias + float(weights.sum()) + 0.5 * float(total @ total - (vectors * vectors).sum())
    return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def shrunk(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Values moved towards zero by an amount, and no further than zero."""
    return np.sign(values) * np.maximum(np.abs(values) - by, 0)


def fit_machine(
    rows: list[np.ndarray], toxic: np.ndarray, passes: int = 15, rate: float = 0.4, vector_rate: float = 0.12,
    weight_cost: float = 3e-4, vector_cost: float = 3e-3, seed: int = 0,
) -> FactorizationMachine:
    """Fit to the log loss with a cost on the size of every weight and vector, by stochastic gradient steps.

    All parameters shrink at each step. For terms that a text does not hold
    this waits until they are next seen (``paid``), so a step costs no more
    than its text. Terms that only single texts hold shrink to nothing, and
    frequent ones that tell something, alone or in pairs, outgrow the cost.
    """
    pick = np.random.default_rng(seed)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    weights, vectors = np.zeros(PLACES), pick.normal(0, 0.1, (PLACES, FACTORS))
    bias = float(np.log(share / (1 - share)))
    due, paid = 0.0, np.zeros(PLACES)
    steps = passes * len(rows)
    for step, i in enumerate(i for _ in range(passes) for i in pick.permutation(len(rows))):
        at, left = rows[i], 1 - step / steps
        due += rate * left
        owed, paid[at] = due - paid[at], due
        weight, vector = shrunk(weights[at], owed * weight_cost), shrunk(vectors[at], owed[:, None] * vector_cost)
        error = chance(bias, weight, vector) - toxic[i]
        total = vector.sum(axis=0)
        bias -= 0.1 * rate * left * error
        weights[at] = weight - rate * left * error
        # Without the bound on its length, a long text's total would blow the vectors up.
        vectors[at] = vector - vector_rate * left * error * (total - vector) / max(1.0, float(total @ total) ** 0.5)
    owed = due - paid
    return FactorizationMachine(
        shrunk(weights, owed * weight_cost).astype(np.float32),
        shrunk(vectors, owed[:, None] * vector_cost).astype(np.float32),
        bias,
    )


def _placed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = TermPlaces()
    for batch in slices(batches, "text"):
        found = [find(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], names=["label", "at"])


def train_toxicity(sample: DataFrame) -> FactorizationMachine:
    """Fit a machine to a bounded sample with columns text and label (1: toxic)."""
    table = sample.mapInArrow(_placed_rows, "label int, at array<int>").toArrow()
    rows = [x.values.to_numpy() for x in table.column("at")]
    return fit_machine(rows, np.array(table.column("label").to_pylist(), float))


@dataclass
class ToxicityScorer:
    """Makes, in a task, the function from a text to its score."""

    model: FactorizationMachine

    def __call__(self):
        places = TermPlaces()
        return lambda text: self.model.score(places(text))


def with_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "score"
) -> DataFrame:
    """Add the probability that each whole text is toxic, learnt from ``labels`` (id and toxic, 1: toxic).

    At most ``SAMPLE`` labelled rows are used; labels other than 0 and 1 and
    rows without an id are left out. Null and blank texts get the share of
    toxic texts that the machine learnt.
    """
    model = train_toxicity(labelled_sample(docs, labels, id_col, text_col, "toxic", SAMPLE))
    return docs.withColumn(name, scored(F.col(text_col), ToxicityScorer(model), docs))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labels of those not held out."""
    out = held_out("doc_id", 3, 1)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows = with_toxicity(docs, read_table(spark, root, "labels").where(~out))
    return rows.select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
