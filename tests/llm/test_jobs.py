"""Jobs over whole tables return what plain code gives, and the pipeline's stages take effect.

All personal data and keys are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_tokens import numbers

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encoded(tokenizer, text):
    return b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text or "", add_special_tokens=False).ids)


def put(spark, folder, rows):
    """Store (doc_id, text) rows as the documents table of the folder."""
    full = [(doc_id, "made-up", "en", len(text or ""), text) for doc_id, text in rows]
    spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def prose(seed, words=160):
    rng = random.Random(seed)
    pick = lambda: "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3)))
    return ". ".join(" ".join([pick().title(), "the", *(pick() for _ in range(8)), "of", "and"]) for _ in range(words // 12)) + "."


def test_pipeline_keeps_good_texts_once_without_personal_data(spark, tmp_path):
    good = {i: prose(i) for i in range(1, 9)}
    good[3] += " Write to ann.lee@mail.example.org today."
    bad = {20: None, 21: "", 22: "too short", 23: "again and again " * 90, 24: "% $ # " * 80}
    copies = {30: good[1], 31: good[1], 32: good[2].upper().capitalize()}
    folder = put(spark, tmp_path, (good | bad | copies).items())
    pieces = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    groups = [{1, 30, 31}, {2, 32}, *({i} for i in range(3, 9))]
    assert sorted(len(g & pieces.keys()) for g in groups) == [1] * len(groups)
    assert pieces.keys() <= set().union(*groups)
    tokenizer = library("word_bpe_49k.json")
    for doc_id, own in pieces.items():
        text = re.sub(r"ann\S+", "<EMAIL>", (good | copies)[doc_id])
        ids = numbers(b"".join(r.ids for r in sorted(own, key=lambda r: r.start)))
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, put(spark, tmp_path, [(1, None)])).count() == 0
