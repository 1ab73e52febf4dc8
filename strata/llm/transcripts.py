"""Chat turns from plain transcripts, by a hidden Markov model over their lines.

A line's hidden state is the role that speaks and whether a turn begins there.
What shows are the speaker marker at its start (``User:``, ``[BOT]``,
``### Assistant``), if any, and features of the line itself. Viterbi's
algorithm finds the likeliest states of a whole transcript, so turns without a
marker, or with one that also occurs in ordinary text, are told by what
surrounds them. The turns are then written in one canonical form.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices

ROLES = ("system", "user", "assistant")
# A role that begins a turn, or goes on with one.
STATES = [(role, begins) for role in ROLES for begins in (True, False)]
# Markers that a model knows by name at most, and how often each must occur; all others are known by their form.
MARKERS = 1000
LEAST_SEEN = 10
# The share of a marker's lines that begin a turn (and, for one known by name, of one role) from which it names a speaker.
SPEAKS = 0.8
MARKER = regex.compile(r"^\s*(?:#+\s*(?P<name>\w{1,20})\s*:?\s*$|[\[<(*|]+(?P<name>\w{1,20})[\]>)*|]+:?\s*|(?P<name>\w{1,20})\s*[:>]\s+)")


def marker_of(line: str) -> str:
    """The form and the lower-case name of a line's marker, as ``marker form name``; ``marker`` if it has none."""
    found = MARKER.match(line)
    if not found:
        return "marker"
    start = line.lstrip()[0]
    form = "heading" if start == "#" else "bracket" if start in "[<(*|" else "plain"
    return f"marker {form} {found['name'].lower()}"


def form_of(marker: str) -> str:
    """What a marker shares with all others of its form."""
    return marker.rpartition(" ")[0] or marker


def line_features(lines: list[str]) -> list[tuple[str, ...]]:
    """For each line: its speaker marker, its place after a blank line, its length, and how it ends."""
    out, after_blank = [], True
    for line in lines:
        bare = line.strip()
        out.append((
            marker_of(line),
            f"blank {after_blank} {not bare}",
            f"length {len(bare).bit_length()}",
            f"end {'?' if bare.endswith('?') else ':' if bare.endswith(':') else ''}",
        ))
        after_blank = not bare
    return out


@dataclass
class RoleModel:
    """Log probabilities: of the first state, of each next state, and of each feature value in each state."""

    first: np.ndarray
    following: np.ndarray
    values: dict[str, np.ndarray]
    unknown: dict[str, np.ndarray]
    speakers: frozenset[str]

    def emission(self, value: str) -> np.ndarray:
        """The log probability of a feature value in each state; a marker without its own goes by its form."""
        kind = value.split(" ")[0]
        if value not in self.values and kind == "marker":
            value = form_of(value)
        return self.values.get(value, self.unknown[kind])

    def spoken(self, line: str) -> str:
        """The first line of a turn without its marker, if that is one that names speakers."""
        marker = marker_of(line)
        known = marker if marker in self.values else form_of(marker)
        return MARKER.sub("", line, count=1) if known in self.speakers else line

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest state of each line."""
        shown = [sum(map(self.emission, x)) for x in line_features(lines)]
        best, back = self.first + shown[0], []
        for emission in shown[1:]:
            ways = best[:, None] + self.following
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + emission
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit_roles(counts: dict[tuple[str, str], int], smoothing: float = 0.5) -> RoleModel:
    """A model from counts of (state number, feature value), (``first``, state) and (state, ``next`` state)."""
    n = len(STATES)
    first, following = np.full(n, smoothing), np.full((n, n), smoothing)
    # A turn's role cannot change without a new turn.
    for a, (role, _) in enumerate(STATES):
        for b, (other, begins) in enumerate(STATES):
            if not begins and other != role:
                following[a, b] = 1e-12
    values: dict[str, np.ndarray] = {}
    totals: dict[str, np.ndarray] = {k: np.full(n, smoothing) for k in ("marker", "blank", "length", "end")}
    for (left, right), count in counts.items():
        if left == "first":
            first[int(right)] += count
        elif right.startswith("next "):
            following[int(left), int(right[5:])] += count
        else:
            values.setdefault(right, np.full(n, smoothing))[int(left)] += count
            totals[right.split(" ")[0]][int(left)] += count
    first[[k for k, (_, begins) in enumerate(STATES) if not begins]] = 1e-12
    kinds = Counter(v.split(" ")[0] for v in values)
    starts = [k for k, (_, begins) in enumerate(STATES) if begins]
    speakers = frozenset(
        v for v, x in values.items()
        if v.startswith("marker ") and (x[starts].max() if v.count(" ") > 1 else x[starts].sum()) >= SPEAKS * x.sum()
    )
    scale = {k: totals[k] + smoothing * kinds[k] for k in totals}
    return RoleModel(
        np.log(first / first.sum()),
        np.log(following / following.sum(axis=1, keepdims=True)),
        {v: np.log(x / scale[v.split(" ")[0]]) for v, x in values.items()},
        {k: np.log(smoothing / x) for k, x in scale.items()},
        speakers,
    )


def _state_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = {state: k for k, state in enumerate(STATES)}
    counts: Counter = Counter()
    for batch in slices(batches, "text"):
        for text, roles, begins in zip(*(batch.column(c).to_pylist() for c in ("text", "roles", "begins"))):
            lines = (text or "").split("\n")
            states = [numbers.get((r, b)) for r, b in zip(roles or [], begins or [])]
            if len(states) != len(lines) or None in states:
                continue
            counts["first", str(states[0])] += 1
            counts.update((str(a), f"next {b}") for a, b in zip(states, states[1:]))
            counts.update((str(s), v) for s, x in zip(states, line_features(lines)) for v in x)
    left, right = zip(*counts) if counts else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(left, pa.string()), pa.array(right, pa.string()), pa.array(counts.values(), pa.int64())], names=["left", "right", "n"]
    )


def train_roles(labelled: DataFrame) -> RoleModel:
    """Count states and features over all labelled transcripts.

    ``labelled`` has columns text, roles and begins, the latter two with one
    entry for each line. Rows whose entries don't fit their lines are left out.
    """
    counts = (
        labelled.select("text", "roles", "begins")
        .mapInArrow(_state_counts, "left string, right string, n long")
        .groupBy("left", "right").agg(F.sum("n").alias("n"))
    )
    marker = F.col("right").startswith("marker ")
    # Markers are an open set; the most frequent ones are told apart.
    named = (
        counts.where(marker).groupBy("right").agg(F.sum("n").alias("all")).where(F.col("all") >= LEAST_SEEN)
        .orderBy(F.desc("all"), "right").limit(MARKERS).select("right", F.lit(True).alias("named"))
    )
    value = F.when(marker & F.col("named").isNull(), F.regexp_replace("right", " [^ ]*$", "")).otherwise(F.col("right"))
    rows = counts.join(F.broadcast(named), "right", "left").groupBy("left", value.alias("right")).agg(F.sum("n").alias("n")).collect()
    return fit_roles({(r["left"], r["right"]): r["n"] for r in rows})


def parse_transcript(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn, without its speaker marker and blank lines around the text."""
    if not text or not text.strip():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.states(lines)):
        role, begins = STATES[state]
        if begins or not turns:
            turns.append((role, [model.spoken(line)]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(x).strip()) for role, x in turns]


def chat_turns(transcripts: DataFrame, text_col: str, model: RoleModel) -> DataFrame:
    """Add ``turns`` (role, text) and ``chat``, their canonical form, to each transcript.

    In that form a turn is a line with its role, its text, and an end line.
    A null or blank transcript has no turns and an empty chat.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)  # bounded by the number of markers

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in texts:
            found = [parse_transcript(t, shared.value) for t in batch.to_pylist()]
            yield pa.array([[{"role": r, "text": t} for r, t in turns] for turns in found], kind)

    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")))
    return transcripts.withColumn("turns", parse(F.col(text_col))).withColumn("chat", F.array_join(rendered, ""))
