"""Packing tokens of all documents into fixed-length training sequences: concatenate and cut.

The first pass encodes every document and adds up tokens within each
partition. Prefix sums over the partitions' totals then give each document its
place in one endless stream of tokens. The second pass cuts that stream every
``length`` tokens; a document that crosses a cut lies in several pieces. Only
the last sequence can need padding.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from signal_lake.llm.byte_pair import read_definition, short_words
from signal_lake.llm.storage import stored
from signal_lake.llm.workers import send_code


def only_letters(word: str) -> bool:
    """Whether the word is letters alone and stays so in lower case and in composed form."""
    return word.isalpha() and (word.isascii() or word.lower().isalpha() and is_normalized("NFC", word))


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, remembering words.

    Only for tokenizers that treat words between spaces independently.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.words: dict[str, bytes] = {"": b""}
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A word of letters and the punctuation after it; any other word is all in the second part."""
        core = word.rstrip(string.punctuation)
        if core.isascii() and core.isalpha():
            return core.lower(), word[len(core) :]
        return (core, word[len(core) :]) if only_letters(core) else ("", word)

    def learn(self, words: set[str]) -> None:
        parts = {w: self.parts(w) for w in words}
        letters, others = (set(p).difference(self.words) for p in zip(*parts.values())) if parts else (set(), set())
        plain = list(letters) if self.ends_word.any() else []
        # Words of letters are one piece each, so many are encoded as one text and parted after their last tokens.
        ids = np.array(self.encode_text(" ".join(plain)), "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        if len(ends) != len(plain):  # the tokenizer takes a letter for something else
            plain = ends = []
        packed, start = ids.tobytes(), 0
        for word, end in zip(plain, ends):
            self.words[word] = packed[4 * start : 4 * end]
            start = end
        for word in others if plain else others | letters:
            self.words[word] = np.array(self.encode_text(word), "<u4").tobytes()
        self.words.update((w, self.words[a] + self.words[b]) for w, (a, b) in parts.items())

    def encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array, end_token: int) -> pa.Array:
        """Packed ids of each text, with ``end_token`` after them.

        Arrow splits the texts and numbers their distinct words, so that only
        these become Python objects; their ids are then gathered with numpy.
        """
        # No other word has a line break, so the last one of each text stands for the end token.
        ended = pc.binary_join_element_wise(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), "\n", " ")
        split = pc.split_pattern(ended, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.words["\n"] = end_token.to_bytes(4, "little")
        self.learn(set(filterfalse(self.words.__contains__, distinct)))
        ids = list(map(self.words.__getitem__, distinct))
        lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        starts = np.cumsum(lengths, dtype=np.int32) - lengths
        word = words.indices.to_numpy()
        counts = lengths[word]
        ends = np.cumsum(counts, dtype=np.int32)
        places = np.repeat(starts[word] - ends + counts, counts)
        places += np.arange(len(places), dtype=np.int32)
        packed = np.frombuffer(b"".join(ids), "<u4")[places]
        offsets = np.concatenate([[0], ends[np.cumsum(pc.list_value_length(split).to_numpy()) - 1]]) * 4
        if len(self.words) > self.remembered:
            self.words = short_words(self.words, self.remembered) | {"": b""}
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed)])


def text_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so many bytes of text; a longer text has its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy().astype(np.int64)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer."""
    return WordEncoder(definition)


def encode_stream(df: DataFrame, tokenizer_file: str, text: str, end_token: int) -> DataFrame:
    """Replace the text by its packed ids, and add each row's place within its partition's tokens."""
    send_code(df)
    definition = read_definition(tokenizer_file)
    others = [f for f in df.schema.fields if f.name != text]
    schema = StructType([*others, StructField("ids", BinaryType()), StructField("part", IntegerType()), StructField("part_start", LongType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = word_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, text):
            ids = encoder.encode(batch[text], end_token)
            ends = total + np.cumsum(pc.binary_length(ids).to_numpy().astype(np.int64) // 4)
            starts, total = np.concatenate([[total], ends[:-1]]), int(ends[-1])
            columns = [batch[f.name] for f in others] + [ids, pa.array(np.full(len(ids), part, np.int32)), pa.array(starts)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        encoder.words = short_words(encoder.words, encoder.remembered) | {"": b""}

    return df.mapInArrow(encoded, schema)


def pack(df: DataFrame, tokenizer_file: str, text: str = "text", length: int = 2048, end_token: int = 1) -> DataFrame:
    """One row for each piece of a document in a sequence, with the document's other columns.

    ``sequence_id`` and ``offset`` place the piece, ``start`` counts the
    document's tokens before it, ``length`` its own; ``ids`` holds them packed
    as little-endian unsigned 32-bit integers. ``doc_tokens`` counts the
    document's tokens with ``end_token``, which follows every document. A null
    or empty text is that one token. Every sequence but the last is full. An
    empty table gives no pieces. Equal rows are packed one by one.
    """
    added = ("ids", "part", "part_start", "start", "length", "doc_tokens", "sequence_id", "offset")
    kept = [c for c in df.columns if c == text or c not in added]
    encoded = stored(encode_stream(df.select(*kept), tokenizer_file, text, end_token), "token-stream")
    tokens = F.floor(F.octet_length("ids") / 4)
    # One row for each partition of the input, so the table is small at any size.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = encoded.groupBy("part").agg(F.max(F.col("part_start") + tokens).alias("total"))
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_offset"))
    placed = encoded.join(F.broadcast(starts), "part").withColumns(
        {"doc_tokens": tokens.cast("long"), "first": F.col("part_offset") + F.col("part_start")}
    )
    last = F.col("first") + F.col("doc_tokens") - 1

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("first"), F.lit(0).cast("long"))
        end = F.least((sequence + 1) * length - F.col("first"), F.col("doc_tokens"))
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int"))
        offset = F.col("first") + start - sequence * length
        return F.struct(start.alias("start"), (end - start).alias("length"), sequence.alias("sequence_id"), offset.alias("offset"), ids.alias("ids"))

    sequences = F.sequence(F.floor(F.col("first") / length), F.floor(last / length))
    others = [c for c in kept if c != text]
    return placed.select(*others, "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece")).select(*others, "doc_tokens", "piece.*")
