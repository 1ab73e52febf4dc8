"""The JVM-side text fold equals the stated rule computed with Python's unicodedata."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.text import accent_case_key, group_key

ALPHABET = st.sampled_from(
    list("aAeEiIoOuUnNcCsSzZ ßøØæÆ-_'.0123")
    + list("áàâäãåÁÀÂÄÃÅéèêëÉÈÊËíìîïÍÌÎÏóòôöõÓÒÔÖÕúùûüÚÙÛÜñÑçÇşŞžŽ")
    + ["́", "̀", "̈", "̧", "̊", "̃"]
    + list("ΑαΣσςΩωДдЖжЁё漢字") + ["ẞ", "İ", "Å", "Ω", "ﬁ"]
)


def rule(s: str, trim: bool) -> str:
    if trim:
        s = s.rstrip(" ")
    d = unicodedata.normalize("NFD", s)
    return "".join(c for c in d if not unicodedata.category(c).startswith("M")).lower()


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=200, max_size=400))
def test_fold_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", group_key(F.col("v")).alias("g"), accent_case_key(F.col("v")).alias("k")).collect()
    for r in got:
        assert r["g"] == rule(r["v"], True), (r["v"], r["g"], rule(r["v"], True))
        assert r["k"] == rule(r["v"], False), (r["v"], r["k"], rule(r["v"], False))


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(group_key(F.col("v"))).first()[0] is None


def test_hangul_groups_by_its_letters(spark):
    words = ["한국어", "가", "각", "힣x é", "탱크 "]
    rows = spark.createDataFrame([(w, unicodedata.normalize("NFD", w)) for w in words], "a string, b string")
    for r in rows.select("a", group_key("a").alias("x"), group_key("b").alias("y")).collect():
        plain = "".join(c for c in unicodedata.normalize("NFD", r["a"].rstrip(" ")) if not unicodedata.category(c).startswith("M"))
        assert r["x"] == r["y"] == plain.lower()
