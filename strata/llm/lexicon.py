"""Token ids of whole texts, and texts of token ids, through a compiled lexicon of frequent words.

The most frequent words of the corpus are compiled into a minimal acyclic
automaton, in which words share their endings as well as their beginnings.
Each arc gives out a number, and the sum along a word's path is the word's
place in a table of token ids. The automaton is one file of a few MB that
every task maps into memory, so its pages are shared by the tasks of a
machine. A word that it lacks is merged from its letters by the tokenizer's
own rules, so the ids don't depend on which words were compiled.
"""

from __future__ import annotations

import io
import json
import uuid
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokenization import TextEncoder, tokenizer_spec
from strata.llm.words import LONGEST_WORD, REMEMBERED_WORDS, slices
from strata.session import checkpoint_dir, cut_lineage, warehouse_root
from strata.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# Words that are compiled; all others are merged when they are met.
LEXICON_WORDS = 50_000


def word_counts(docs: DataFrame, text_col: str, spec: str) -> DataFrame:
    """word and n: how often each piece of up to 64 bytes, as the tokenizer splits texts, stands in all of them."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # the tokenizer's file: one size for any corpus

    def emit(found: Counter, encoder: TextEncoder) -> pa.RecordBatch:
        total: Counter = Counter()
        for word, n in found.items():
            for piece in encoder.pieces(word.decode()):
                total[piece] += n
        found.clear()
        kept = [(w, n) for w, n in zip(map(str.encode, total), total.values()) if len(w) <= LONGEST_WORD]
        words, counts = zip(*kept) if kept else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found = TextEncoder(shared.value), Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update((text or "").encode().split())
            if len(found) >= REMEMBERED_WORDS:
                yield emit(found, encoder)
        yield emit(found, encoder)

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, words: int) -> list[bytes]:
    """The most frequent words, ``words`` at most, without those that are as frequent as the first one left out.

    Frequencies are compared by eighths of a doubling, so that a few hundred
    sums tell where to cut and no more than ``words`` rows reach the driver.
    """
    counts = cut_lineage(counts.where(F.col("n") > 1).withColumn("level", F.floor(F.log2("n") * 8)), "word-counts")
    room, least = words, None
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        if n > room:
            break
        room, least = room - n, level
    return [bytes(r["word"]) for r in counts.where(F.col("level") >= least).select("word").collect()] if least is not None else []


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """The minimal automaton of the words in ``entries``, with the token ids of each, as one flat array.

    Words are added in order. Once a word leaves the path of the one before
    it, the states left behind are final and each is replaced by an equal one
    that exists already, if any. An arc gives out the number of words that
    come before those behind it.
    """
    states: dict[tuple, int] = {}
    ends, totals, keys, outputs, targets = [], [], [], [], []
    path: list[tuple[list, list]] = [([False], [])]  # whether a word ends here, and the arcs, along the last word

    def close() -> int:
        (end,), arcs = path.pop()
        shape = (end, *arcs)
        if shape not in states:
            number = states[shape] = len(ends)
            before = int(end)
            for letter, target in arcs:
                keys.append(number * 256 + letter)
                outputs.append(before)
                targets.append(target)
                before += totals[target]
            ends.append(end)
            totals.append(before)
        return states[shape]

    last = b""
    for word in [*sorted(entries), b""]:
        shared = len(commonprefix([last, word]))
        while len(path) > shared + 1:
            letter = last[len(path) - 2]
            target = close()
            path[-1][1].append((letter, target))
        path += [([False], []) for _ in word[shared:]]
        if word:
            path[-1][0][0] = True
        last = word
    root = close()
    ids = [np.frombuffer(entries[word], "<u4") for word in sorted(entries)]
    starts = np.cumsum([0, *map(len, ids)])
    head = [root, len(keys), len(ends), len(ids)]
    return np.concatenate([head, keys, outputs, targets, ends, starts, *ids]).astype(np.int32)


class Lexicon:
    """Finds words in a compiled automaton, many at a time."""

    def __init__(self, flat: np.ndarray):
        self.root, arcs, states, words = flat[:4].tolist()
        sizes = [arcs, arcs, arcs, states, words + 1]
        self.keys, self.outputs, self.targets, self.ends, self.starts, self.ids = np.split(flat[4:], np.cumsum(sizes))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The token ids of each word, or None where the lexicon lacks it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root, np.int32)
        place = np.zeros(len(words), np.int32)
        held = np.zeros(len(words), bool)
        going, step = np.arange(len(words)), 0
        while len(going):
            over = lengths[going] == step
            held[going[over]] = self.ends[state[going[over]]] != 0
            going = going[~over]
            key = state[going] * np.int32(256) + letters[first[going] + step]
            at = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
            known = self.keys[at] == key if len(self.keys) else np.zeros(len(going), bool)
            going, at = going[known], at[known]
            place[going] += self.outputs[at]
            state[going] = self.targets[at]
            step += 1
        low, high = self.starts[place * held], self.starts[place * held + 1 * held]
        return [self.ids[a:b].astype("<u4").tobytes() if h else None for h, a, b in zip(held.tolist(), low.tolist(), high.tolist())]


class LexiconCoder:
    """Texts to token ids and back, with the words of a lexicon found and all others merged."""

    def __init__(self, spec: str, flat: np.ndarray):
        self.encoder = TextEncoder(spec)
        self.lexicon = Lexicon(flat)
        self.known: dict[str, bytes] = {}
        tokenizer = self.encoder.tokenizer
        self.plain = json.loads(spec).get("decoder") is None
        self.tokens = [(tokenizer.id_to_token(k) or "").encode() for k in range(max(tokenizer.get_vocab().values()) + 1)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit numbers; none for a null text."""
        split = [self.encoder.pieces(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        for piece, ids in zip(new, self.lexicon.find(list(map(str.encode, new)))):
            self.known[piece] = self.encoder.encode_piece(piece) if ids is None else ids
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONGEST_WORD:
                del self.known[piece]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids; a tokenizer without a decoder joins its tokens by spaces."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if not self.plain:
            return self.encoder.tokenizer.decode(numbers, skip_special_tokens=False)
        return b" ".join(map(self.tokens.__getitem__, numbers)).decode()


def share_lexicon(spark: SparkSession, flat: np.ndarray) -> str:
    """Hand a compiled lexicon to all executors as a file; returns its name among the session's files."""
    data = io.BytesIO()
    np.save(data, flat)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = f"{(checkpoint_dir(spark) or warehouse_root(spark)).rstrip('/')}/{name}"
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    stream.write(data.getvalue())
    stream.close()
    context.addFile(path)
    return name


def corpus_lexicon(docs: DataFrame, text_col: str, spec: str, words: int = LEXICON_WORDS) -> np.ndarray:
    """Compile the most frequent words of all texts, ``words`` at most."""
    encoder = TextEncoder(spec)
    return compile_lexicon({word: encoder.encode_piece(word.decode()) for word in frequent_words(word_counts(docs, text_col, spec), words)})


def with_tokens(docs: DataFrame, text_col: str, spec: str, name: str = "tokens", words: int = LEXICON_WORDS) -> DataFrame:
    """Add ``name``, a struct of ``ids`` (little-endian unsigned 32-bit) and ``decoded``, the text they stand for.

    All other columns stay as they are. A null or empty text has no ids and an
    empty decoded text.
    """
    spark = docs.sparkSession
    file = share_lexicon(spark, corpus_lexicon(docs, text_col, spec, words))
    shared = spark.sparkContext.broadcast(spec)  # the tokenizer's file: one size for any corpus
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])

    @F.arrow_udf("ids binary, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = LexiconCoder(shared.value, np.load(SparkFiles.get(file), mmap_mode="r"))
        for batch in batches:
            rows = []
            for start in range(0, len(batch), 256):
                ids = coder.encode(batch.slice(start, 256).to_pylist())
                rows += [{"ids": x, "decoded": coder.decode(x)} for x in ids]
            yield pa.array(rows, kind)

    return docs.withColumn(name, run(F.col(text_col)))


def document_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: its number of tokens, and digests of the ids and of the decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = with_tokens(docs, "text", tokenizer_spec(TOKENIZER, tokenizer_dir))
    return coded.select(
        "doc_id",
        (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )
