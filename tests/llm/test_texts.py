"""Tokens, languages and quality of texts, against whole-text library calls and real tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, language, quality, token_files
from tessera.llm.tables import read_table

# Made-up odd texts.
ODD = [None, "", " ", "It's 42% done.\n\nIT'S  Done,done.", "Été à Köln, STRASSE ß", "e\u0301 \u0301x Σας ΟΔΟΣ",
       "<|endoftext|> a\x1cb\u2003c", "日本語 テキスト 🙂👩‍👩‍👧", "word " * 30_000, "x" * 3_000, "a\r\n\tb" + " " * 5_000 + "c",
       "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 7, t, "s", 5) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, id string, token_ids int").repartition(3)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    whole = Tokenizer.from_str(text)
    whole.encode_special_tokens = True
    token_files.write_token_files(docs, str(tmp_path / "corpus"), text)
    start, want = 0, []
    for i, t in enumerate(ODD):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]
        want.append((i * 7, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    got = token_files.read_token_files(spark, str(tmp_path / "corpus"), with_ids=True)
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == want
    token_files.write_token_files(docs.limit(0), str(tmp_path / "empty"), text)
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_word_encoder_equals_whole_calls():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    whole, encoder = Tokenizer.from_str(text), token_files.WordEncoder(text)
    whole.encode_special_tokens = True
    rng = np.random.default_rng(3)
    # Made-up words from letters, marks, digits and characters that split words or change form.
    signs = list("abcABCéÉÿßÀ×÷'.,!%*#_`^[]{}<|>@&~09\u0301\u00aa\u0130\u03a3\x0b\x1c\x85\u00a0 \n") + ["'s", "'LL", "<|endoftext|>", "word "]
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(4_000)]
    for part in (texts[:3_000], texts[2_000:], [""]):
        ids, sizes = encoder.encode(part)
        want = [e.ids for e in whole.encode_batch(part, add_special_tokens=False)]
        assert sizes.tolist() == list(map(len, want))
        assert ids.tolist() == [i for found in want for i in found]


def test_byte_bpe_round_trip(docs):
    ranks = byte_bpe.read_ranks()
    whole = byte_bpe.encoding(ranks)
    rows = (byte_bpe.with_token_ids(docs, ranks)
            .withColumn("back", byte_bpe.decoded("token_ids", ranks)).collect())
    assert len(rows) == len(ODD)
    for r in rows:
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == whole.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()
        assert r["id"] == "s"
    for text in (" " * 12_000 + "b", "a" + "\n " * 7_000, "a.\n" + " " * 15_000 + " b c"):
        assert byte_bpe.encode_text(whole, text).tolist() == whole.encode_ordinary(text)


@pytest.mark.parametrize("space", [" ", "\u00a0", "\u3000", "\v", "\x85", "\u2003\u2028", " \u00a0\n", "\t\u3000\r\n", "\x1c"])
def test_byte_bpe_takes_endless_white_space(space):
    whole = byte_bpe.encoding(byte_bpe.read_ranks())
    for before, after in (("a", "b"), ("", ""), ("\u3042.", "1"), ("x", "")):
        short = before + space * 15_000 + after
        assert byte_bpe.encode_text(whole, short).tolist() == whole.encode_ordinary(short)
        endless = before + space * 1_000_000 + after
        assert whole.decode(byte_bpe.encode_text(whole, endless).tolist()) == endless


def test_languages_of_held_out_documents(spark, sf001, docs):
    found = language.languages_of_documents(spark, sf001)
    known = read_table(spark, sf001, "documents").select("doc_id", "lang").filter("lang is not null")
    right = (found.filter("held_out").join(known, "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0])
    assert right > 0.95
    model = language.train(read_table(spark, sf001, "documents"))
    odd = {r["doc_id"]: r for r in language.with_language(docs, model).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 7, 14)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in odd.values()) and len(odd) == len(ODD)
    nothing = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_short_texts_have_a_language_wherever_they_stand(spark):
    model = language.train(spark.createDataFrame([("the cat and a dog", "en"), ("la casa y el perro", "es")],
                                                 "text string, lang string"))
    for text in ("A", "A.", "ab"):
        alone = language.bundle([text], np.arange(1), 1)[0]
        assert alone.any()
        for texts in ([text, "x yz"], ["x yz", text, ""], ["", "x yz", text]):
            vectors = language.bundle(texts, np.arange(len(texts)), len(texts))
            assert (vectors[texts.index(text)] == alone).all()
            rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("same", F.col("text"))
            found = {r["same"]: r["lang_pred"] for r in language.with_language(rows.coalesce(1), model).collect()}
            assert found[text] != "und" and found.get("", "und") == "und"


def test_measures_of_one_text():
    text = "a b c\na b c\n \na b c # é|\u00a0x"
    words, chars, symbols, same_lines, repeated = quality.measure(text)[:5]
    assert (words, chars, symbols, same_lines, repeated) == (11, 14, 2, 1, 9)
    assert quality.measure(None)[:5] == (0, 0, 0, 0, 0)


def test_votes_agree_with_labels(spark, sf001, docs):
    judged = quality.judge(read_table(spark, sf001, "documents"))
    both = judged.filter("not _quality.base_failed").join(read_table(spark, sf001, "labels"), "doc_id")
    right = F.avg((F.col("_quality.kept") == (F.col("quality") == 1)).cast("double"))
    assert both.agg(right).first()[0] > 0.95
    assert quality.judge(docs).count() == len(ODD)
    assert quality.good_documents(docs.limit(0)).count() == 0
