"""The compiled lexicon against a plain dict, and coded texts against the tokenizer's own calls."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from strata.llm.lexicon import Lexicon, LexiconCoder, compile_lexicon, document_token_digests, frequent_words, with_tokens, word_counts
from strata.llm.tokenization import tokenizer_spec
from tests.llm.helpers import documents, folder, words

# Made-up texts for this test.
ODD = ["", " \n\t", "Σίσυφος ΣΑΣ", "é é ﬁ İstanbul", "<|endoftext|> it's 42", "한국어 テスト 🙂​", "a\x00b", "ß" * 500, "Ᲊ Ɤ"]


def test_lexicon_equals_a_dict():
    pick = random.Random(1)
    for _ in range(50):
        make = lambda: bytes(pick.choices(b"abcz\xff\x00", k=pick.randrange(1, 7)))
        entries = {make(): np.array(pick.choices(range(70_000), k=pick.randrange(0, 4)), "<u4").tobytes() for _ in range(pick.randrange(60))}
        asked = [*entries, *(make() for _ in range(50))]
        pick.shuffle(asked)
        assert Lexicon(compile_lexicon(entries)).find(asked) == [entries.get(w) for w in asked]


def test_automaton_is_minimal():
    # All 64 words of six letters a or b: one state for each number of letters left.
    entries = {bytes(97 + (k >> i & 1) for i in range(6)): np.array([k], "<u4").tobytes() for k in range(64)}
    assert compile_lexicon(entries)[1:4].tolist() == [12, 7, 64]


def test_any_lexicon_gives_the_same_ids():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        spec = tokenizer_spec(name)
        plain = Tokenizer.from_str(spec)
        for known in ({}, {b"it's": np.array(plain.encode("it's").ids, "<u4").tobytes()}):
            coder = LexiconCoder(spec, compile_lexicon(known))
            for text, ids in zip(ODD, coder.encode(ODD)):
                expected = plain.encode(text, add_special_tokens=False).ids
                assert np.frombuffer(ids, "<u4").tolist() == expected
                assert coder.decode(ids) == plain.decode(expected, skip_special_tokens=False)


def test_digests_equal_the_tokenizer(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {k: words(k, random.Random(k).randrange(1, 300)) for k in range(100)}
    texts |= {1000 + k: t for k, t in enumerate(ODD)} | {2000: None, 2001: words(5, 30_000), 2002: "x" * 100_000}
    rows = document_token_digests(spark, folder(documents=documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_frequent_words_are_counted_over_all_texts(spark):
    spec = tokenizer_spec("word_bpe_49k.json")
    docs = documents(spark, {1: "A a b b a a b b c", 2: "a a a a b b b b c d", 3: None})
    assert sorted(frequent_words(word_counts(docs, "text", spec), 2)) == [b"a", b"b"]
    assert sorted(frequent_words(word_counts(docs, "text", spec), 3)) == [b"a", b"b", b"c"]
    assert frequent_words(word_counts(docs, "text", spec), 1) == []


def test_other_columns_stay(spark):
    rows = documents(spark, [(1, "a b"), (1, "a b"), (None, None)]).selectExpr("*", "'x' AS ids", "1 AS word")
    out = with_tokens(rows, "text", tokenizer_spec("word_bpe_49k.json"))
    assert out.columns == [*rows.columns, "tokens"] and out.drop("tokens").exceptAll(rows).count() == 0 and out.count() == 3
    assert document_token_digests(spark, folder(documents=documents(spark, {}))).count() == 0
