"""Packing of tokenised documents into fixed windows by non-negative least squares.

Documents are cut at multiples of the window. Shallow combinations of piece
lengths that fill a window are enumerated, and non-negative least squares
finds how often to use each so that together they match the histogram of
lengths. The counts are rounded down and what remains is packed greedily,
longest first. Only the histogram, with one entry for each length up to the
window, is planned on the driver; pieces find their places by their length
and their number among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.numbering import numbered
from strata.llm.tokenization import TextEncoder, tokenizer_spec
from strata.llm.words import slices
from strata.session import cut_lineage
from strata.sources.tables import read_table

WINDOW = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Lengths are rounded up to this many steps a window when combinations are enumerated.
STEPS = 256

PIECES = "id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, spec: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """id, start, length, doc_tokens and ids (little-endian 32-bit) of each piece of at most ``window`` tokens.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # the tokenizer's file: one size for any corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((id_, start, len(piece) // 4, total, piece))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                names=["id", "start", "length", "doc_tokens", "ids"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECES)


def combinations(steps: int) -> np.ndarray:
    """One column for each way to fill ``steps`` with up to three whole lengths; rows are lengths from 1."""
    parts = [(steps,)]
    parts += [(a, steps - a) for a in range(1, steps // 2 + 1)]
    parts += [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    columns = np.zeros((steps, len(parts)))
    for k, lengths in enumerate(parts):
        for length in lengths:
            columns[length - 1, k] += 1
    return columns


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    scale = max(1.0, float(np.abs(b).max(initial=0)))
    while len(active) < a.shape[0]:
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance * scale:
            break
        active.append(best)
        while active:
            trial = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if trial.min() > 0:
                x[:] = 0
                x[active] = trial
                break
            now = x[active]
            falling = trial <= 0
            step = np.min(now[falling] / np.maximum(now[falling] - trial[falling], 1e-300))
            moved = now + step * (trial - now)
            x[:] = 0
            x[active] = moved
            active = [k for k, value in zip(active, moved) if value > tolerance * scale]
            x[[k for k in range(len(x)) if x[k] and k not in active]] = 0
        if best not in active:
            break
    return x


def packing_plan(histogram: dict[int, int], window: int, steps: int = STEPS) -> list[tuple[list[int], int]]:
    """Patterns (piece lengths, how many windows use them) that use up a histogram of lengths."""
    left = dict(histogram)
    plan: list[tuple[list[int], int]] = []
    step = -(-window // steps)
    steps = window // step
    by_step: dict[int, list[int]] = {}
    for length in sorted(left):
        by_step.setdefault(min(-(-length // step), steps), []).append(length)

    def use(lengths: list[int], most: int) -> int:
        times = min([most, *(left[x] // lengths.count(x) for x in set(lengths))])
        if times:
            plan.append((lengths, times))
            for x in lengths:
                left[x] -= times
        return times

    if left:
        wanted = np.array([sum(left[x] for x in by_step.get(k + 1, [])) for k in range(steps)], float)
        ways = combinations(steps)
        counts = np.floor(non_negative_least_squares(ways, wanted) + 1e-6).astype(int)
        for way in np.flatnonzero(counts).tolist():
            todo = int(counts[way])
            sizes = [k + 1 for k in range(steps) for _ in range(int(ways[k, way]))]
            while todo:
                lengths = []
                for size in sizes:  # the longest pieces of each rounded length that are left
                    lengths += [x for x in reversed(by_step.get(size, [])) if left[x] > lengths.count(x)][:1]
                if len(lengths) < len(sizes) or sum(lengths) > window or not (done := use(lengths, todo)):
                    break
                todo -= done
    # The rest, longest first, each window filled with the longest pieces that still fit.
    open_lengths = sorted(x for x, n in left.items() if n)
    while open_lengths:
        lengths, room = [], window
        high = len(open_lengths)
        while high := bisect_right(open_lengths, room, 0, high):
            length = open_lengths[high - 1]
            copies = min(room // length, left[length])
            lengths += [length] * copies
            room -= copies * length
            high -= 1
        use(lengths, max(left.values()))
        open_lengths = [x for x in open_lengths if left[x]]
    return plan


def pack_pieces(pieces: DataFrame, key: list[str], length_col: str = "length", window: int = WINDOW) -> DataFrame:
    """Add sequence_id and offset: the place of each piece in windows of at most ``window`` tokens.

    ``pieces`` must give the same rows each time it is read, with lengths from
    1 to ``window``; ``key`` tells its rows apart. Sequences are numbered from
    0 without gaps and hold their pieces without gaps.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # at most ``window`` rows
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for lengths, times in packing_plan(counts, window):
        offset = 0
        for length in dict.fromkeys(lengths):
            copies = lengths.count(length)
            slots.append((length, used[length], used[length] + copies * times, copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    spark = pieces.sparkSession
    schema = "slot_length long, low long, high long, copies long, first_sequence long, first_offset long"
    # Bounded by the window, not by the corpus: a few slots for each length.
    plan = F.broadcast(spark.createDataFrame(slots, schema))
    place = F.col("_number") - F.col("low")
    return (
        numbered(pieces, [length_col], key, "_number")
        .join(
            plan,
            (F.col(length_col) == F.col("slot_length"))
            & (F.col("_number") >= F.col("low"))
            & (F.col("_number") < F.col("high")),
        )
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(place / F.col("copies")))
        .withColumn("offset", F.col("first_offset") + (place % F.col("copies")) * F.col(length_col))
        .drop("_number", *(c.split()[0] for c in schema.split(", ")))
    )


def packed_sequences(docs: DataFrame, id_col: str, text_col: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences: sequence_id, its pieces in order (id, start, offset, length) and their token ids.

    ``ids`` holds little-endian unsigned 32-bit token ids, at most one window of them.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer_spec(TOKENIZER, tokenizer_dir))
    # Written once, so the number of a row is the same whenever it is read.
    pieces = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(pieces.drop("ids"), ["row"])
    # A sequence has at most as many pieces as the window has tokens.
    whole = placed.join(pieces.select("row", "ids"), "row").groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "id", "start", "length", "ids"))).alias("_all")
    )
    return whole.select(
        "sequence_id",
        F.transform("_all", lambda p: F.struct(p["id"].alias(id_col), p["start"].alias("start"), p["offset"].alias("offset"),
                                               p["length"].alias("length"))).alias("pieces"),
        F.aggregate("_all", F.lit(b""), lambda done, p: F.concat(done, p["ids"])).alias("ids"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    spec = tokenizer_spec(TOKENIZER, tokenizer_dir)
    pieces = token_pieces(read_table(spark, root, "documents"), "doc_id", "text", spec)
    summed = pieces.withColumns({"ids_crc32": F.crc32("ids"), "row": F.monotonically_increasing_id()}).drop("ids")
    return pack_pieces(cut_lineage(summed, "pieces"), ["row"]).select(
        F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
