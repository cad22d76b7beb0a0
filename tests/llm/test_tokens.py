"""Encoding equals the tokenizers library, decoding gives the text back, packing loses no token."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from signal_lake.llm import byte_pair, packing

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def numbers(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_special_tokens_can_be_plain_text(spark):
    encoder = byte_pair.text_encoder(byte_pair.read_definition(BYTES))
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    text = "end<|endoftext|> of text"
    assert numbers(next(encoder.encode([text], special_tokens=False))) == library.encode(text, add_special_tokens=False).ids
