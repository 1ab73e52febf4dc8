"""Quality and toxicity scores: accuracy on held-out rows of a corpus made up for the test."""

import random

import numpy as np

from strata.llm.quality import document_quality, with_quality
from strata.llm.toxicity import FactorizationMachine, TermPlaces, document_toxicity, with_toxicity
from tests.llm.helpers import documents, folder, words


def test_held_out_rows_are_told_apart(spark):
    texts, labels = {}, []
    for k in range(600):
        bad, toxic = k % 4 == 0, k % 5 == 0
        text = f"{words(k, 60)}{' you blorfish zank' if toxic else ''}."
        texts[k] = " ".join(f"{w}%%%" for w in text.split()) if bad else text
        labels.append((k, int(not bad), int(toxic)))
    texts |= {1000: None, 1001: ""}
    root = folder(documents=documents(spark, texts), labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    for job, at in ((document_quality, 1), (document_toxicity, 2)):
        rows = job(spark, root).collect()
        assert sorted(r["doc_id"] for r in rows) == sorted(texts) and all(0 <= r["score"] <= 1 for r in rows)
        held = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
        assert sum(r["predicted"] == labels[r["doc_id"]][at] for r in held) >= 0.95 * len(held) > 0


def test_documents_may_have_a_column_of_any_name(spark):
    docs = documents(spark, {k: words(k, 20) + " zank" * (k % 2) for k in range(60)}).selectExpr("*", "'x' AS label", "1 AS quality", "2 AS toxic", "3 AS _id")
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(60)], "doc_id long, quality int, toxic int")
    for add in (with_quality, with_toxicity):
        out = add(docs, labels)
        assert out.columns == [*docs.columns, "score"] and out.count() == 60


def test_two_neutral_words_that_are_toxic_together_are_learnt(spark):
    # Made-up texts: each of the four words is as frequent in toxic texts as in others.
    pick, texts, labels = random.Random(1), {}, []
    for k in range(2600):
        left, right = pick.choice(["arble", "bolt"]), pick.choice(["corn", "dust"])
        texts[k] = f"{words(k, 15, 2000)} {left} {words(-k, 15, 2000)} {right}"
        labels.append((k, int((left == "arble") == (right == "corn"))))
    root = folder(documents=documents(spark, texts), labels=spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = [(r["predicted"], labels[r["doc_id"]][1]) for r in document_toxicity(spark, root).collect() if r["held_out"]]
    toxic = [found for found, label in held if label]
    assert sum(toxic) >= 0.9 * len(toxic) > 0 and sum(f for f, label in held if not label) <= 0.02 * len(held)


def test_machine_equals_the_sum_over_all_pairs():
    pick = np.random.default_rng(0)
    at = TermPlaces()("Some words, some marks!")
    model = FactorizationMachine(pick.normal(size=2**18), pick.normal(size=(2**18, 4)), 0.3)
    pairs = sum(float(model.vectors[a] @ model.vectors[b]) for k, a in enumerate(at) for b in at[:k])
    plain = 1 / (1 + np.exp(-(0.3 + model.weights[at].sum() + pairs)))
    assert len(at) == 5 and abs(model.score(at) - plain) < 1e-9
