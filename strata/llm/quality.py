"""Text quality by Naive Bayes support vectors.

A text is the set of its n-grams: single words, and runs of up to four word
forms. A word's form says how it is spelled (letter case, marks at its ends)
and whether it repeats a word just before it, so runs of forms tell prose from
shouting, symbol noise and loops in any language. Each n-gram's indicator is
scaled by the log of how much likelier the n-gram is in good texts than in bad
ones; a linear hinge-loss model over the scaled indicators is then fitted by
dual coordinate descent.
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
from strata.llm.words import WordTable, hash_table, hashes, ngram_hashes, slices, words_of
from strata.sources.tables import read_table

BITS = 20
LONGEST_RUN = 4
# Labelled texts that a fit uses at most.
SAMPLE = 20_000
# The least score of a text that counts as good.
THRESHOLD = 0.7
LOWER = xxh3_64_intdigest(b"lower ")


def word_form(word: bytes) -> int:
    """A hash of a word's letter case and of the marks that follow its last letter or digit."""
    if word.isalpha() and word.islower():
        return LOWER
    text = word.decode("utf-8", "surrogatepass")
    end = len(text)
    while end and not text[end - 1].isalnum():
        end -= 1
    stem = text[:end]
    case = "none" if not stem else "upper" if len(stem) > 1 and stem.isupper() else "title" if stem[0].isupper() else "lower"
    return xxh3_64_intdigest(f"{case} {text[end:end + 3]}".encode("utf-8", "surrogatepass"))


class TextIndicators:
    """The n-grams of a text as sorted numbers below 2 to the power of ``BITS``."""

    def __init__(self):
        self.words = hash_table()
        self.forms = WordTable(word_form)

    def __call__(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        names = hashes(words, self.words)
        forms = hashes(words, self.forms)
        forms[1:][names[1:] == names[:-1]] += np.uint64(1)
        grams = [names, *(ngram_hashes(forms, n) + np.uint64(n) for n in range(1, LONGEST_RUN + 1))]
        return np.unique((np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass
class QualityModel:
    """Weights of the indicators, already scaled; ``slope`` and ``shift`` turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, indicators: np.ndarray) -> float:
        """Indicators times weights, plus the bias; the indicators that have a weight are scaled to unit length."""
        known = self.weights[indicators]
        return float(known.sum() / max(1, np.count_nonzero(known)) ** 0.5 + self.bias)

    def score(self, indicators: np.ndarray) -> float:
        """The probability that a text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators) + self.shift, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """For each indicator, the log of its share in good texts over its share in bad ones."""
    counts = np.full((2, 2**BITS), smoothing)
    for indicators, label in zip(rows, good):
        counts[int(label), indicators] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(
    rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 20, seed: int = 0
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise half their squared length plus ``cost`` times the hinge losses."""
    signs = np.where(good, 1.0, -1.0)
    # The rarer class weighs as much as the other one.
    caps = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    weights, bias, duals = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    values = [scale[x] / max(1, len(x)) ** 0.5 for x in rows]
    lengths = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - slope / lengths[i], 0.0), caps[i])
            step = (dual - duals[i]) * signs[i]
            if step:
                duals[i] = dual
                weights[rows[i]] += step * values[i]
                bias += step
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits margins to labels, by Newton's method."""
    # Softened targets keep the curve finite when the margins part the classes.
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    x = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ x, -30, 30)))
        gain = design.T @ (target - p) - 1e-6 * x
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, gain)
        x = x + move * min(1.0, 5 / max(np.abs(move).max(), 1e-12))
    return float(x[0]), float(x[1])


def fit_quality(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and turn margins into probabilities on the rest.

    With no rows, or with one class only, every text gets the share of good
    rows, or a half.
    """
    if len(rows) < 10 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(2**BITS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    last = np.arange(len(rows)) % 5 == 4
    first = [x for x, out in zip(rows, last) if not out]
    scale = log_count_ratios(first, good[~last])
    weights, bias = dual_coordinate_descent(first, good[~last], scale)
    model = QualityModel((weights * scale).astype(np.float32), bias)
    margins = np.array([model.margin(x) for x, out in zip(rows, last) if out])
    model.slope, model.shift = fit_sigmoid(margins, good[last])
    return model


def _indicator_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indicators = TextIndicators()
    for batch in slices(batches, "text"):
        found = [indicators(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(found, pa.list_(pa.int32()))], names=["label", "indicators"]
        )


def train_quality(sample: DataFrame) -> QualityModel:
    """Fit a model to a bounded sample with columns text and label (1: good)."""
    table = sample.mapInArrow(_indicator_rows, "label int, indicators array<int>").toArrow()
    rows = [x.values.to_numpy() for x in table.column("indicators")]
    return fit_quality(rows, np.array(table.column("label").to_pylist(), int) == 1)


@dataclass
class QualityScorer:
    """Makes, in a task, the function from a text to its score."""

    model: QualityModel

    def __call__(self):
        indicators = TextIndicators()
        return lambda text: self.model.score(indicators(text))


def with_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "score"
) -> DataFrame:
    """Add the probability that each whole text is good, learnt from ``labels`` (id and quality, 1: good).

    At most ``SAMPLE`` labelled rows are used; labels other than 0 and 1 and
    rows without an id are left out. Null and blank texts get the score of a
    text without n-grams; without labels every text scores a half.
    """
    model = train_quality(labelled_sample(docs, labels, id_col, text_col, "quality", SAMPLE))
    return docs.withColumn(name, scored(F.col(text_col), QualityScorer(model), docs))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for quality, learning from the labels of those not held out."""
    out = held_out("doc_id", 4, 2)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows = with_quality(docs, read_table(spark, root, "labels").where(~out))
    return rows.select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
