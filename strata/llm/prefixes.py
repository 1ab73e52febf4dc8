"""The prefix tree of conversations: which openings they share, and what sharing saves.

Each turn is known by a digest, and a conversation by its path, the digests of
its turns one after another. Equal paths are merged first. The paths then lie
in containers, one for each next turn below a head of the tree. A container
that holds more than a task's share of all paths is burst: its common opening
joins the heads and its paths are dealt over new containers by the turn that
follows. The containers that are left are sorted and swept, each by one task,
and every node comes out when the sweep leaves it. Heads are swept in parts,
whose sums are added up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.numbering import shuffle_partitions
from strata.session import cut_lineage

WORDS = "[^\\x20\\x09-\\x0D]+"
# Bytes of a turn in a path: 16 of its digest and 4 of its number of words.
STEP = 20
# Letters of joined ids that travel as one row.
CHUNK = 1 << 16

SEQUENCES = "path binary, conv_id long, n_convs long, ends_sha256 string"
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, head binary, parent binary"
)


def turn_keys(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """conv_id, turn and key of each turn; turns have equal keys if role and text are equal (null: empty)."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS)).cast("long")), 8, "0")
    return turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.concat(digest, words).alias("key"))


def conversation_paths(keys: DataFrame) -> DataFrame:
    """conv_id and path of each conversation, its turns in order (null first, ties by key).

    A row whose ``key`` is null holds no turn, but makes its conversation known.
    """
    turn = F.when(F.col("key").isNotNull(), F.struct("turn", "key"))
    found = keys.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    return found.select("conv_id", F.unhex(F.array_join(F.transform("all", lambda t: t["key"]), "")).alias("path"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbours with equal paths into rows that hold their ids as text, of a bounded length."""
    path, first, n, ids, size = None, None, 0, [], 0
    for batch in batches:
        rows = []
        for p, c in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if p != path or size > CHUNK:
                if n:
                    rows.append((path, first, n, ",".join(ids)))
                path, first, n, ids, size = p, c, 0, [], 0
            ids.append(str(c))
            n += 1
            size += len(ids[-1]) + 1
        yield _batch(rows, "path binary, conv_id long, n long, ids string")
    if n:
        yield _batch([(path, first, n, ",".join(ids))], "path binary, conv_id long, n long, ids string")


def _digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all rows of a path, in the order of their ids, into one with the digest of the joined text."""
    path, first, n, digest = None, None, 0, None
    for batch in batches:
        rows = []
        for p, c, m, ids in zip(*(batch.column(k).to_pylist() for k in ("path", "conv_id", "n", "ids"))):
            if p != path:
                if n:
                    rows.append((path, first, n, digest.hexdigest()))
                path, first, n, digest = p, c, 0, sha256()
            digest.update((("," if n else "") + ids).encode())
            n += m
        yield _batch(rows, SEQUENCES)
    if n:
        yield _batch([(path, first, n, digest.hexdigest())], SEQUENCES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """path, smallest conv_id, n_convs and the digest of all ids, for each distinct path.

    A path that many conversations share is first dealt over several tasks by
    id; one task then digests their joined ids, a chunk at a time.
    """
    order = ["path", "conv_id"]
    dealt = paths.select("path", "conv_id").repartitionByRange(shuffle_partitions(paths), *order).sortWithinPartitions(*order)
    chunks = dealt.mapInArrow(_joined_ids, "path binary, conv_id long, n long, ids string")
    return chunks.repartition("path").sortWithinPartitions(*order).mapInArrow(_digested_ids, SEQUENCES)


def _opening(path: str | Column, turns: Column) -> Column:
    return F.substring(path, F.lit(1), (turns * STEP).cast("int"))


def with_heads(sequences: DataFrame, share: int | None = None) -> DataFrame:
    """Add ``head``, the depth of the deepest head above each path, and ``owned``.

    A container with more than ``share`` paths is burst; by default that is an
    equal share for each partition of a shuffle, so there are never more such
    containers than partitions. A path counts for the heads below depth
    ``owned`` on its way: each head but the root is counted by one path.
    """
    parts = shuffle_partitions(sequences)
    todo = sequences.withColumns({"head": F.lit(0), "owned": F.lit(0)})
    share = share or -(-sequences.count() // parts)
    done = []
    while True:
        container = _opening("path", F.col("head") + 1)
        large = cut_lineage(
            todo.groupBy(container.alias("_container"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("path").alias("_low"), F.max("path").alias("_high"))
            .where(F.col("_n") > share)
            .mapInArrow(_common_openings, "_container binary, _low binary, _head int"),
            "burst",
        )
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, todo)
        # At most one row for each partition of a shuffle.
        met = todo.join(F.broadcast(large), container == F.col("_container"), "left")
        met = cut_lineage(
            met.withColumn("owned", F.when(F.col("_head").isNull() | (F.col("path") == F.col("_low")), F.col("owned")).otherwise(F.col("_head"))),
            "containers",
        )
        done.append(met.where(F.col("_head").isNull()).drop("_container", "_low", "_head"))
        todo = met.where(F.col("_head").isNotNull()).withColumn("head", F.col("_head")).drop("_container", "_low", "_head")


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    most, at = min(len(a), len(b)), 0
    while at < most and a[at : at + STEP] == b[at : at + STEP]:
        at += STEP
    return at // STEP


def _common_openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low, high = batch.column("_low").to_pylist(), batch.column("_high").to_pylist()
        heads = pa.array(map(_shared_turns, low, high), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("_container"), batch.column("_low"), heads], names=["_container", "_low", "_head"])


class _Node:
    """A node whose subtree is being swept."""

    __slots__ = ("head", "counts", "words", "first", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, head: bytes | None, counts: bool, words: int):
        self.head, self.counts, self.words = head, counts, words
        self.first, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = None, []

    def add(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on sorted paths: whole ones with their parent's conv_id, and this task's part of each head.

    A node waits for its parent to be left, as only then is the parent's
    smallest conv_id known; one below a head names the head instead.
    """
    name = lambda path, depth: blake2b(path[: depth * STEP], digest_size=16).digest()
    last, nodes, out = b"", [], []

    def leave() -> None:
        node, depth = nodes.pop(), len(nodes)
        above = nodes[-1] if nodes else None
        leaves = node.leaves if node.children or node.head else 1
        saved = node.saved + node.words * (node.n - node.counts)
        row = (node.first, depth, None, node.n, node.children, leaves, saved, node.ends, node.head)
        out.extend((*x[:2], node.first, *x[3:], None, None) for x in node.waiting)
        if above is None or above.head:
            out.append((*row, above and above.head))
        else:
            above.waiting.append(row[:8])
        if above:
            above.add(node.first, node.n)
            above.children += node.counts
            above.leaves += leaves
            above.saved += saved

    for batch in batches:
        columns = (batch.column(k).to_pylist() for k in ("path", "conv_id", "n_convs", "ends_sha256", "head", "owned"))
        for path, conv, n, ends, head, owned in zip(*columns):
            shared = _shared_turns(last, path)
            while len(nodes) > shared + 1:
                leave()
            for depth in range(len(nodes), len(path) // STEP + 1):
                words = int.from_bytes(path[depth * STEP - 4 : depth * STEP]) if depth else 0
                nodes.append(_Node(name(path, depth) if depth <= head else None, depth > owned, words))
            nodes[-1].add(conv, n)
            nodes[-1].ends = ends
            last = path
        yield _batch(out, NODES)
        out.clear()
    while nodes:
        leave()
    yield _batch(out, NODES)


def prefix_tree(keys: DataFrame, share: int | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``keys``, as ``turn_keys`` gives them.

    A node at depth d stands for the conversations that begin with the same d
    turns; the root has depth 0 and all conversations. conv_id is the smallest
    of them, parent_conv_id that of the node one turn shorter, n_convs their
    number, n_children the number of different next turns and n_leaves that of
    nodes without children in the subtree. saved_tokens are the words that
    need no second processing where the subtree's shared turns are processed
    once. ends_sha256 is the digest of the ids of the conversations that end
    here, ascending and joined by commas. Rows without a conv_id are passed
    over; without conversations there are no nodes. A conversation is one row
    of 20 bytes a turn.
    """
    sequences = cut_lineage(distinct_paths(conversation_paths(keys)), "paths")
    placed = with_heads(sequences, share)
    container = _opening("path", F.col("head") + 1)
    swept = cut_lineage(
        placed.repartition(shuffle_partitions(keys), container)
        .sortWithinPartitions("path")
        .select("path", "conv_id", "n_convs", "ends_sha256", "head", "owned")
        .mapInArrow(_sweep, NODES),
        "nodes",
    )
    added = {k: F.sum(k).alias(k) for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    heads = cut_lineage(
        swept.where(F.col("head").isNotNull())
        .groupBy("head", "depth", "parent")
        .agg(F.min("conv_id").alias("conv_id"), *added.values(), F.max("ends_sha256").alias("ends_sha256"))
        .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))),
        "heads",
    )
    above = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("_above"))
    whole = swept.where(F.col("head").isNull())
    rows = heads.withColumn("parent_conv_id", F.lit(None).cast("long")).unionByName(whole).join(above, "parent", "left")
    return rows.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
