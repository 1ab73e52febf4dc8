"""Packing: exact round trip of token ids, full windows, and the least-squares plan."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import combinations, non_negative_least_squares, packed_documents, packing_plan
from strata.llm.tokenization import TextEncoder, tokenizer_spec
from tests.llm.helpers import documents, folder, words

ODD = ["", " \n\t", "Σίσυφος ΣΑΣ", "é é ﬁ İstanbul", "<|endoftext|> it's 42", "한국어 テスト 🙂​", "a\x00b", "ß" * 50]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = TextEncoder(tokenizer_spec(name))
    every = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    # Every character of the first three planes, between letters and alone.
    letters = ["".join(f"a{c}s {c}\n" for c in every[k : k + 2000]) for k in range(0, len(every), 2000)]
    pairs = " ".join(a + b for a in every[:0x250] for b in every[:0x250:7])
    for text in [*ODD, *letters, pairs, words(1, 50), "don't stop!!! ,,, 3.14", "x<|startoftext|><|ENDOFTEXT|> y"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece_of_one_sequence(spark, tokenizer):
    texts = {k: words(k, random.Random(k).randrange(1, 400)) for k in range(300)}
    texts |= {1000 + k: t for k, t in enumerate(ODD)} | {2000: None, 2001: words(5, 6000)}
    rows = packed_documents(spark, folder(documents=documents(spark, texts))).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for doc, pieces in by_doc.items():
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            piece = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(piece)
            at += r["length"]
        assert at == len(ids)
    total = 0
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
        total += at
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert len(by_sequence) <= -(-total // 2048) + 2


def test_plan_uses_up_the_histogram():
    pick = random.Random(3)
    for _ in range(20):
        histogram = {pick.randrange(1, 65): pick.randrange(1, 500) for _ in range(pick.randrange(1, 40))}
        used = defaultdict(int)
        for lengths, times in packing_plan(histogram, 64, steps=16):
            assert times > 0 and sum(lengths) <= 64
            for x in lengths:
                used[x] += times
        assert used == histogram
    assert packing_plan({}, 64) == []


def test_least_squares_is_optimal():
    # At the optimum no column can lower the error, and used columns are level.
    ways = combinations(12)
    wanted = np.random.default_rng(1).integers(0, 100, 12).astype(float)
    x = non_negative_least_squares(ways, wanted)
    gain = ways.T @ (wanted - ways @ x)
    assert x.min() >= 0 and gain.max() < 1e-6 and np.abs(gain[x > 0]).max() < 1e-6


def test_no_rows(spark):
    assert packed_documents(spark, folder(documents=documents(spark, {}))).count() == 0
