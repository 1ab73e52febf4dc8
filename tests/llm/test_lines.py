"""Repeated lines against a plain loop over all documents."""

import hashlib
import random
from collections import defaultdict

import pytest

from strata.llm.lines import document_line_dedup, without_repeated_lines
from tests.llm.helpers import documents, folder, words

SPACE = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute(texts):
    holders = defaultdict(set)
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key_of(line)].add(k)
    out = {}
    for k, t in texts.items():
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key_of(x)) < 40 or len(holders[key_of(x)]) < 5 or max(holders[key_of(x)]) == k]
        out[k] = (len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def texts():
    shared = [words(k, 12) for k in range(12)] + ["é" * 39, "é" * 40, "short line", " " + "x" * 39 + " "]
    out = {}
    for k in range(400):
        pick = random.Random(k)
        lines = [words(1000 + 7 * k + n, pick.randrange(0, 15)) for n in range(pick.randrange(0, 6))]
        for _ in range(pick.randrange(0, 5)):
            line = pick.choice(shared[: 4 if k < 200 else 16])
            lines.insert(pick.randrange(len(lines) + 1), pick.choice([line, line.upper(), f" {line}\t\r", f"\v{line}"]))
        out[3 * k] = "\n".join(lines)
    return out | {5000: None, 5001: "", 5002: "\n\n", 5003: shared[0] + "\n" + shared[0], 5004: shared[1]}


def test_lines_equal_those_of_a_plain_loop(spark, texts):
    rows = document_line_dedup(spark, folder(documents=documents(spark, texts))).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows} == brute(texts)
    assert len(rows) == len(texts)


def test_other_columns_null_and_repeated_ids_stay(spark):
    line = words(1, 20)
    docs = documents(spark, [(None, line), (None, None)] + [(k, line) for k in (1, 2, 3, 3, 9, 9)]).selectExpr(
        "doc_id", "text", "source as key", "lang as id", "n_chars as places"
    )
    out = without_repeated_lines(docs, "doc_id", "text")
    assert out.columns == [*docs.columns, "n_dropped"]
    assert sorted((r["doc_id"] or 0, r["text"] or "-", r["n_dropped"]) for r in out.collect()) == sorted(
        [(0, line, 0), (0, "-", 0), (9, line, 0), (9, line, 0), *((k, "-", 1) for k in (1, 2, 3, 3))]
    )


def test_no_rows(spark):
    assert document_line_dedup(spark, folder(documents=documents(spark, {}))).count() == 0
