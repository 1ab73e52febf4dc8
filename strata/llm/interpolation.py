"""A language model by deleted interpolation, and the log probability of every text under it.

A word's probability mixes three estimates: how often it follows the word
before it, how often it occurs at all, and one share for each known word. The
weights of the mixture depend on how often the context occurs and are learnt by
expectation-maximisation on held-out counts: each training word is left out of
the counts in turn. Each training token is the context of one other, the end
of a text being that of its first word, so a context occurs as often as its
word does.

Documents are counted in slices. A slice names each of its words and pairs once
to the part of the counts that holds it, in ascending lists of hashes, so even
the most frequent word comes to its part only once for each slice. The slice's
text travels along as places in its list of words, a piece with each part, and
meets the counts again by slice. The counts of each token are written once and
read for the held-out counts and for the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.labelled import held_out
from strata.llm.numbering import shuffle_partitions
from strata.llm.words import folded_words, mixed, slices
from strata.session import cut_lineage
from strata.sources.tables import read_table

# The end of a text as a token, and the context of its first word. No word holds white space.
END = b"\n"
# Bytes of text in a slice of documents, and for each part of the counts. Longer slices repeat
# more of their pairs and so send less; a task holds one slice or one part at a time.
SLICE_BYTES = 16_000_000
PART_BYTES = 8_000_000
BUCKETS = 50
STEPS = 60
# The lowest bit of a pair's hash makes room for a mark on tokens of training texts.
TRAINING = np.uint64(1)

ABOUT = "ids array<string>, training binary, totals array<long>"
# The counts of words and pairs are those of the slice's training texts at first, then those of all slices.
BLOCKS = f"part int, slice long, {ABOUT}, places binary, words binary, word_counts binary, pairs binary, pair_counts binary"
COUNTED = f"part int, slice long, {ABOUT}, places binary, words binary, word_counts binary, pair_counts binary, new_words long"
JOINED = f"{ABOUT}, pairs binary, counts binary, tokens long, new_words long"
SCORED = "id string, training boolean, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, the lowest bytes first, compressed."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return pa.compress(bytes([width]) + planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), np.uint8)
    planes = raw[1:].reshape(raw[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<i8").ravel()


def _pack_hashes(ascending: np.ndarray) -> bytes:
    return _pack(np.diff(ascending, prepend=np.uint64(0)))


def _unpack_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data).view(np.uint64))


def _rows(batches: Iterator[pa.RecordBatch], schema: str) -> Iterator[dict]:
    names = [x.split()[0] for x in schema.split(",")]
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).select(names).to_pylist()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {
        "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
        "double": pa.float64(), "string": pa.string(), "array<string>": pa.list_(pa.string()), "boolean": pa.bool_(),
    }
    fields = [x.split() for x in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


class Places(dict):
    """Numbers words 0, 1, 2, ... as they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


def _pairs(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it, from the hashes of the words and each token's place there.

    Every text closes with an end, so the token before a text's first word is one too.
    """
    with np.errstate(over="ignore"):
        return mixed(words[places] + mixed(words)[np.roll(places, 1)]) & ~TRAINING


def _document_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    held, size = [], 0
    for batch in slices(batches, "text", 64):
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _blocks(parts: int):
    """Each slice's distinct words and pairs with how often training texts hold them, and its text as numbers, by part."""
    bounds = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def cuts(ascending: np.ndarray) -> list[slice]:
        edges = [0, *np.searchsorted(ascending, bounds).tolist(), len(ascending)]
        return list(map(slice, edges, edges[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _document_slices(batches):
            found, texts = Places(), []
            for batch in held:
                for text in batch.column("text").to_pylist():
                    tokens = [*folded_words(text), END]
                    texts.append(np.fromiter(map(found.__getitem__, tokens), np.int32, len(tokens)))
            totals = [len(t) for t in texts]
            words, place = np.unique(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)), return_inverse=True)
            places = place[np.concatenate(texts)]
            del found, texts
            training = np.concatenate([b.column("training").to_numpy(zero_copy_only=False) for b in held]).astype(np.bool_)
            own = np.repeat(training, totals)
            word_counts = np.bincount(places[own], minlength=len(words))
            tokens = _pairs(words, places) | own
            tokens.sort()
            starts = _starts(tokens & ~TRAINING)
            pairs, pair_counts = tokens[starts] & ~TRAINING, np.add.reduceat(tokens & TRAINING, starts)
            del tokens
            about = [i for b in held for i in b.column("id").to_pylist()], training.tobytes(), totals
            name = held[0].column("row")[0].as_py()
            rows = []
            for part, (word, pair) in enumerate(zip(cuts(words), cuts(pairs))):
                rows.append((
                    part, name, *(about if part == 0 else (None, None, None)),
                    _pack(places[len(places) * part // parts : len(places) * (part + 1) // parts]),
                    _pack_hashes(words[word]), _pack(word_counts[word]), _pack_hashes(pairs[pair]), _pack(pair_counts[pair]),
                ))
            yield _batch(rows, BLOCKS)

    return run


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The sum over all lists for each hash of each list, and how many distinct hashes have one above zero."""
    known = np.sort(np.concatenate(hashes))
    known = known[_starts(known)]
    places = [np.searchsorted(known, h) for h in hashes]
    sums = np.zeros(len(known), np.int64)
    for at, n in zip(places, counts):
        sums[at] += n
    return [sums[at] for at in places], int(np.count_nonzero(sums))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the training counts of all slices in place of each slice's own."""
    for _, group in groupby(_rows(batches, BLOCKS), itemgetter("part")):
        rows = list(group)
        words, new_words = _summed([_unpack_hashes(r["words"]) for r in rows], [_unpack(r["word_counts"]) for r in rows])
        pairs, _ = _summed([_unpack_hashes(r.pop("pairs")) for r in rows], [_unpack(r["pair_counts"]) for r in rows])
        for row, word, pair in zip(rows, words, pairs):
            row |= {"word_counts": _pack(word), "pair_counts": _pack(pair)}
            yield _batch([(*row.values(), new_words)], COUNTED)
            new_words = 0


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each token of a slice the counts of its pair and its word."""
    for _, group in groupby(_rows(batches, COUNTED), itemgetter("slice")):
        rows = list(group)
        words = np.concatenate([_unpack_hashes(r["words"]) for r in rows])
        places, word_counts, pair_counts = (
            np.concatenate([_unpack(r[x]) for r in rows]) for x in ("places", "word_counts", "pair_counts")
        )
        _, pair = np.unique(_pairs(words, places), return_inverse=True)
        ids, training, totals = (rows[0][x] for x in ("ids", "training", "totals"))
        tokens = int(np.dot(np.frombuffer(training, np.uint8).astype(np.int64), totals))
        yield _batch([(
            ids, training, totals, _pack(pair_counts[pair]), _pack(word_counts[places]), tokens, sum(r["new_words"] for r in rows),
        )], JOINED)


@dataclass
class Slice:
    """The tokens of a slice: how often training texts hold each one's context, its pair and its word."""

    contexts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Slice:
        counts = _unpack(row["counts"])
        return cls(np.roll(counts, 1), _unpack(row["pairs"]), counts)


def _rounded(counts: np.ndarray) -> np.ndarray:
    """Counts below 8 as they are, larger ones as eighths of a power of two."""
    large = 8 + np.rint(8 * (np.log2(np.maximum(counts, 8)) - 3)).astype(np.int64)
    return np.where(counts < 8, counts, large)


def _restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < 8, codes, 2.0 ** ((codes - 8) / 8 + 3))


def _buckets(contexts: np.ndarray) -> np.ndarray:
    """0 for contexts never seen in training, then one bucket for each power of two."""
    return np.where(contexts > 0, 1 + np.log2(np.maximum(contexts, 1)).astype(np.int64), 0)


def _left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many training tokens share a bucket and the rounded counts that are left without them."""
    for row in _rows(batches, "training, totals, pairs, counts"):
        tokens, own = Slice.read(row), np.repeat(np.frombuffer(row["training"], np.bool_), row["totals"])
        pair, word = _rounded(tokens.pairs[own] - 1), _rounded(tokens.counts[own] - 1)
        cells = np.sort((_buckets(tokens.contexts[own]) * 1024 + pair) * 1024 + word)
        starts = _starts(cells)
        yield pa.RecordBatch.from_arrays([pa.array(cells[starts]), pa.array(np.diff(starts, append=len(cells)))], names=["cell", "n"])


def mixture_weights(cells: np.ndarray, times: np.ndarray, tokens: int, words: int) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each bucket, by expectation-maximisation."""
    bucket, pair, word = cells // 1024**2, _restored(cells // 1024 % 1024), _restored(cells % 1024)
    # A bucket's contexts lie between two powers of two.
    context = np.maximum(1.5 * 2.0 ** (bucket - 1) - 1, 1)
    estimates = np.stack([np.minimum(pair / context, 1), word / max(tokens - 1, 1), np.full(len(cells), 1 / (words + 1))], axis=1)
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    for _ in range(STEPS):
        shares = weights[bucket] * estimates
        shares *= (times / shares.sum(axis=1))[:, None]
        # One token's worth of the starting weights keeps empty buckets defined and every weight above zero.
        sums = np.stack([np.bincount(bucket, shares[:, k], BUCKETS) for k in range(3)], axis=1) + [0.3, 0.6, 0.1]
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


@dataclass
class Model:
    """Totals of the training texts and the weights of the three estimates for each bucket of contexts."""

    tokens: int
    words: int
    weights: np.ndarray

    def log_probabilities(self, tokens: Slice) -> np.ndarray:
        bucket = _buckets(tokens.contexts)
        pair, word, uniform = (self.weights[:, k][bucket] for k in range(3))
        return np.log10(
            pair * (tokens.pairs / np.maximum(tokens.contexts, 1)) + word * (tokens.counts / max(self.tokens, 1)) + uniform / (self.words + 1)
        )


def _scores(model: Model):
    """One row for each document: its tokens, those known, base score and model score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches, ABOUT + ", pairs, counts"):
            tokens, totals = Slice.read(row), np.array(row["totals"])
            base = np.log10((tokens.counts + 1) / (model.tokens + model.words + 1))
            each = (tokens.counts > 0).astype(np.int64), base, model.log_probabilities(tokens)
            sums = [np.add.reduceat(x, np.cumsum(totals) - totals).tolist() for x in each]
            yield _batch(list(zip(row["ids"], map(bool, row["training"]), row["totals"], *sums)), SCORED)

    return run


def text_scores(docs: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """Score every whole text under a model of the texts where ``training`` holds.

    Gives the id, ``training``, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (add-one word counts) and score;
    both scores are log10 probabilities of the text. A null text is an empty
    one. Rows that repeat an id, or have none, are scored each by itself.
    """
    rows = docs.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"),
        F.monotonically_increasing_id().alias("row"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(shuffle_partitions(docs), size // PART_BYTES + 1)
    joined = cut_lineage(
        rows.mapInArrow(_blocks(parts), BLOCKS)
        .repartition(parts, "part").sortWithinPartitions("part")
        .mapInArrow(_counted, COUNTED)
        .repartition(parts, "slice").sortWithinPartitions("slice", "part")
        .mapInArrow(_joined, JOINED),
        "counted-tokens",
    )
    tokens, words = (n or 0 for n in joined.agg(F.sum("tokens"), F.sum("new_words")).first())
    cells = joined.mapInArrow(_left_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    model = Model(tokens, words, mixture_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), tokens, words))
    # The ids travel with the counts: a second read of the texts may number its rows differently.
    return joined.mapInArrow(_scores(model), SCORED).select(
        F.col("id").cast(docs.select(id_col).schema[0].dataType).alias(id_col), "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model of those that are not held out."""
    docs = read_table(spark, root, "documents")
    out = held_out("doc_id", 7, 2)
    return text_scores(docs, "doc_id", "text", ~out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
