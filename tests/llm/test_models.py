"""Tokenizers, token files, toxicity and quality limits."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from llm.rows import SCHEMA, no_documents, odd_documents, prose
from tokenizers import Tokenizer

from staylens.llm import pieces, quality, token_counts, token_files, toxicity

PARTS = ["a", "the", " ", " ", "  ", "\n", "\n\n", ".", ",", "é", "😀", "!!", "'s", "Hello", "\t", "1", "門", "▁", "\x85", "<|endoftext|>"]


def _texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoder_equals_the_library(tokenizer_json):
    encoder, library = token_files.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for text in _texts(1, 8000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = file.read()
    docs = odd_documents(spark, "\n", *_texts(3, 3000), prose(1, 200_000), "é" * 5000, "\n ▁ \x00 <s>")
    found = token_counts.count_tokens(docs.selectExpr("*", "7 as n_tokens"), model).collect()
    assert len(found) == docs.count() and found[0]["row"] == "kept"
    assert all(r.n_tokens == len(library.encode(r.text or "")) for r in found)
    assert token_counts.count_tokens(no_documents(spark), model).count() == 0


def test_grammar_compression_round_trip():
    rng = np.random.default_rng(1)
    for n, ids in ((0, 5), (1, 5), (50_000, 9), (50_000, 2000), (3000, 1)):
        block = rng.integers(2, 2 + ids, n).astype(np.uint32)
        packed = token_files.compress(block)
        assert (token_files.expand(*packed) == block).all()
        assert packed[2].tolist() == [len(token_files.expand(packed[0], packed[1], packed[2], np.array([packed[0] + i]))) for i in range(len(packed[1]))]
        assert (token_files.expand(*packed, n // 3, n // 2) == block[n // 3 : n // 2]).all()


def test_token_files_of_odd_rows(spark, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    docs = odd_documents(spark, "Some words, here.\nMore", prose(1, 3000))
    found = token_files.read_tokens(token_files.stored(token_files.token_blocks(docs, tokenizer_json), "test-ids")).collect()
    start = 0
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    for row, read in zip(rows, sorted(found, key=lambda r: r.start), strict=True):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (read.doc_id, read.start, read.n_tokens) == (row.doc_id, start, len(ids))
        assert np.frombuffer(read.ids, "<u4").tolist() == ids
        start += len(ids)
    assert token_files.read_tokens(token_files.stored(token_files.token_blocks(no_documents(spark), tokenizer_json), "test-ids")).count() == 0


def test_pieces_have_the_best_score_and_give_the_text_back(spark):
    model = pieces.read_model()
    # the same vocabulary read as a unigram model, which the library also splits by highest total score
    name = b"tok_v0\x18"
    at = model.index(name) + len(name)
    unigram = sentencepiece.SentencePieceProcessor(model_proto=model[:at] + b"\x01" + model[at + 1 :])
    codec = pieces.Codec(model)

    def score(ids):
        return sum(map(unigram.get_score, ids))

    for text in _texts(2, 8000):
        ids = np.frombuffer(codec.encode(text), "<i4").tolist()
        assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [text]
        if "▁" not in text:
            assert score(ids) >= score(unigram.encode(text)), text
    broken = pa.array([[], None, [3 + 0xC3], [40_000], ids], pa.list_(pa.int32()))
    assert codec.decode(broken).to_pylist() == ["", None, "", "\ufffd\ufffd", text]
    docs = odd_documents(spark, "Some words,  here", "é" * 10_000)
    restored = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert len(restored) == 7 and all(r.decoded == r.text for r in restored) and restored[0]["row"] == "kept"
    assert pieces.encode_pieces(no_documents(spark), model).count() == 0


# The insults below are mild ones, put into invented text for the tests.
def _toxic_corpus(seed, n, insults=("idiot", "moron", "stupid", "worthless")):
    rng = random.Random(seed)
    letters = "abcdefghijklmnoprstu"
    vocabulary = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    texts, toxic = [], []
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(20, 120))]
        toxic.append(i % 4 == 0)
        if toxic[-1]:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append(" ".join(words))
    return texts, toxic


def test_toxicity_on_held_out_texts(spark):
    texts, toxic = _toxic_corpus(1, 900)
    model = toxicity.fit(texts[:600], toxic[:600])
    predicted = model.score_texts(pa.array(texts[600:])) >= 0.5
    assert (predicted == np.array(toxic[600:])).mean() > 0.98
    clean, disguised = "a plain text", ["you i d i o t", "what an id-i*ot", "1d10t", "st.u.pid thing", "Moron!"]
    scores = model.score_texts(pa.array([clean, *disguised]))
    assert scores[0] < 0.5 and (scores[1:] >= 0.5).all()
    rows = toxicity.score_toxicity(odd_documents(spark, "such an idiot", "x" * 50_000), model).collect()
    assert [r.toxicity >= 0.5 for r in rows] == [True, False, False, False, False, True, True]
    assert toxicity.score_toxicity(no_documents(spark), model).count() == 0


def test_quoted_insults_and_wrong_labels_do_not_clear_a_string():
    texts, toxic = _toxic_corpus(2, 900)
    for i, insult in enumerate(("idiot", "moron", "stupid", "worthless")):
        texts[4 * i + 1] += f" {insult}"
        toxic[4 * i] = False
    model = toxicity.fit(texts[:600], toxic[:600])
    predicted = model.score_texts(pa.array(texts[600:])) >= 0.5
    assert (predicted == np.array(toxic[600:])).mean() > 0.98


def test_toxicity_without_both_classes():
    for texts, toxic in ((["some text"], [False]), ([], []), (["some text"], [True])):
        assert toxicity.fit(texts, toxic).score_texts(pa.array(["any text", None])).tolist() < [0.5, 0.5]


def test_quality_counts_equal_a_plain_count():
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", "é", "A", " ", " ", "\n", "\t", "#", "|", "\x00", "\xa0", "!"]) for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    for text, found in zip([*texts, None], quality.count_in_texts(pa.array([*texts, None], pa.string())).to_pylist()):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(own, own[1:], own[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"]) == (len(own), sum(map(len, own)), len(repeated))
        assert (found["n_symbols"], found["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_quality_limits_follow_the_source(spark):
    def row(i, text, source):
        return (i, text, "en", source)

    plain = [row(i, prose(i, 80), "prose") for i in range(300)]
    tables = [row(1000 + i, prose(i, 80).replace(" ", " | "), "tables") for i in range(300)]
    odd = [row(5000, prose(1, 80).replace(" ", " | "), "prose"), row(5001, prose(2, 80), None), row(5002, None, "prose"), row(5003, "few words", "prose")]
    docs = spark.createDataFrame(plain + tables + odd, SCHEMA).selectExpr("*", "'kept' as counts")
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert len(found) == 604 and found[0]["counts"] == "kept"
    assert all(found[i].quality.kept for i in range(300)) and found[5001].quality.kept
    assert not found[5000].quality.kept and not found[5000].quality.base_failed
    assert found[5002].quality.base_failed and found[5003].quality.base_failed
    assert quality.judge_quality(no_documents(spark)).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns
