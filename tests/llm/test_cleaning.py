"""Line-first cleaning: counts against plain loops, and the line rules on made-up lines."""

from collections import Counter

import pytest

from strata.llm.cleaning import cleaned_texts, document_line_quality, failed_rule
from tests.llm.helpers import documents, folder, words

SPACE = " \t\n\v\f\r"
PROSE = "\n".join(f"{words(k, 14, 900)}." for k in range(8))


def brute(text):
    text, found, word = text or "", [], ""
    for c in text + " ":
        if c in SPACE:
            found += [word] if word else []
            word = ""
        else:
            word += c
    windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
    often = Counter(windows)
    inside = {k + n for k, w in enumerate(windows) if often[w] > 1 for n in range(3)}
    lines = text.split("\n")
    repeats = sum(bool(x.strip(SPACE)) and x in lines[:k] for k, x in enumerate(lines))
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(found) < 50 or 100 * len(inside) > 50 * len(found)
    return len(found), sum(map(len, found)), symbols, repeats, len(inside), failed


@pytest.fixture(scope="module")
def texts():
    return {
        1: None, 2: "", 3: " \n\t\v", 4: PROSE, 5: PROSE + "\n" + PROSE, 6: "a b c a b c", 7: "é ß # $5\n" * 30,
        8: words(3, 60) + "\n" + words(3, 60), 9: PROSE + "\n\n" + PROSE.split("\n")[0], 10: "x " * 20_000,
        11: "\n".join(" ".join(f"{w}%%%" for w in x.split()) for x in PROSE.split("\n")), 12: words(9, 49), 13: words(9, 50),
    }


def test_counts_equal_those_of_plain_loops(spark, texts):
    rows = document_line_quality(spark, folder(documents=documents(spark, texts))).collect()
    got = {r["doc_id"]: tuple(r)[1:7] for r in rows}
    assert got == {k: brute(t) for k, t in texts.items()} and len(rows) == len(texts)
    assert {r["doc_id"] for r in rows if r["kept"]} == {4, 9, 13}


def test_rules_name_what_is_wrong():
    assert failed_rule("Home | News | Sport | About us") == "navigation"
    assert failed_rule("WIN!! BIG!! NOW!!") == failed_rule("cheap$$$ pills###") == "punctuation"
    assert failed_rule("We use cookies to improve this site.") == "boilerplate"
    assert failed_rule("She paid $5 for it, then left!") is None and failed_rule("Chapter 3") is None


def test_long_lines_are_judged_like_short_ones():
    assert failed_rule(" | ".join(f"Page {k}" for k in range(200))) == "navigation"
    assert failed_rule("We use cookies to show you more of what you like on this site. " * 20) == "boilerplate"
    story = words(4, 300)
    assert failed_rule(f"{story} yes / no / perhaps") is failed_rule(f"{story} Click here, they said.") is None


def test_failing_lines_go_and_the_rest_stays(spark):
    docs = documents(spark, [(None, f"Home | News | Sport\n{PROSE}\n\nAll rights reserved."), (4, PROSE), (4, PROSE)])
    rows = cleaned_texts(docs, "doc_id", "text").collect()
    assert sorted((r["doc_id"] or 0, r["cleaned"], r["n_lost_words"]) for r in rows) == [(0, PROSE + "\n", 8), (4, PROSE, 0), (4, PROSE, 0)]
    assert cleaned_texts(documents(spark, {}), "doc_id", "text").count() == 0
