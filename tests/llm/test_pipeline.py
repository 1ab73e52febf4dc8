"""The whole pipeline on a small made-up corpus with one case for each stage."""

import numpy as np
import pytest

import corpus_pipeline
from strata.llm.tokenization import TextEncoder, tokenizer_spec
from tests.llm.helpers import documents, folder, words

NOTICE = "this made-up notice stands at the end of every page of one site"


def shout(text):
    return " ".join(f"{w.upper()}!!" for w in text.split())


@pytest.fixture(scope="module")
def root(spark):
    texts = {k: f"{words(k, 80)}.\n{words(500 + k, 40)}." for k in range(120)}
    bad = range(200, 240)
    texts |= {k: shout(words(k, 100)) for k in bad}
    texts |= {300 + k: f"{words(3000 + k, 90)}.\n{NOTICE}" for k in range(8)}
    texts |= {400: texts[7], 401: texts[7] + " more"}
    item = words(9000, 30)
    texts |= {500: f"{words(9001, 50)} {item}.\n{words(9002, 40)}."}
    texts[501] = "\n".join(f"{words(9100 + k, 80)}." for k in range(4))
    labels = spark.createDataFrame([(k, int(k not in bad), 0) for k in [*range(110), *range(200, 235)]], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return texts, folder(documents=documents(spark, texts), labels=labels, benchmark=items)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, root):
    texts, path = root
    docs = spark.read.parquet(f"{path}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path)
        assert after.columns == docs.columns
        gone.append({r["doc_id"] for r in docs.select("doc_id").collect()} - {r["doc_id"] for r in after.select("doc_id").collect()})
        if name == "line dedup":
            held = [r["doc_id"] for r in after.where(after.text.contains(NOTICE)).collect()]
            assert held == [307]
        docs = after
    assert gone == [set(range(200, 240)), set(), {400, 401}, {500}]


def test_sequences_hold_the_tokens_of_what_stays(spark, root):
    texts, path = root
    encoder = TextEncoder(tokenizer_spec("word_bpe_49k.json"))
    found = {}
    for r in corpus_pipeline.run(spark, path).collect():
        ids, at = np.frombuffer(r["ids"], "<u4"), 0
        assert len(ids) <= 2048
        for p in r["pieces"]:
            assert p["offset"] == at
            found[p["doc_id"], p["start"]] = ids[at : at + p["length"]]
            at += p["length"]
        assert at == len(ids)
    whole = {}
    for (doc, _), ids in sorted(found.items()):
        whole.setdefault(doc, []).extend(ids.tolist())
    assert set(whole) == set(texts) - set(range(200, 240)) - {400, 401, 500}
    for doc in (3, 307, 501):
        assert whole[doc] == [*np.frombuffer(encoder.encode(texts[doc]), "<u4").tolist(), 1]


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert corpus_pipeline.run(spark, folder(documents=documents(spark, {}), labels=labels, benchmark=items)).count() == 0
