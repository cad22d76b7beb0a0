"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary.

Words are encoded speculatively. A greedy longest match proposes tokens; then
all adjacent pairs of a block of words are tested at once with numpy. A
sequence of tokens is the byte-pair encoding of its text exactly when every
token encodes to itself and every two neighbours encode to themselves, so a
word whose pairs all pass is done. Only the other words are merged one rank
at a time.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signal_lake.llm.workers import send_code

NEVER = 1 << 40
#: Between a non-space and a single space before another non-space, two words always part.
WORD_GAP = re.compile(r"(?<=\S)(?= \S)")
UNUSUAL_SPACE = re.compile(r"[^\S \n]|\0")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and its byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        letters = byte_letters()
        if spec["normalizer"] or not letters.keys() <= self.ids.keys():
            raise ValueError("a byte-level vocabulary without a normalizer is needed")
        self.split_words = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.longest = max(map(len, self.ids))
        self.prefixes = ahocorasick.Automaton()
        for token in self.ids:
            self.prefixes.add_word(token, 0)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.rank = np.full(size, -1)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            one, two, both = self.ids[a], self.ids[b], self.ids[a + b]
            if self.rank[both] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.merges[one, two] = rank, both
            self.rank[both], self.left[both], self.right[both] = rank, one, two
        keys = np.array([a * size + b for a, b in self.merges])
        self.pair_order = np.argsort(keys)
        self.pair_keys = keys[self.pair_order]
        self.whole = self._whole_tokens()

        self.bytes_of = [b""] * size
        for token, i in chain(self.ids.items(), self.special.items()):
            self.bytes_of[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NEVER."""
        keys = a * len(self.rank) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_order[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses from token a into token b, for each pair.

        Takes the tokens apart again, the later merge first. At each step the
        two pieces that touch must not have a merge that came before the step;
        of equal ranks, the left one came first.
        """
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        limit = np.full(len(a), NEVER) if before is None else before
        while len(open_):
            free = self.pair_rank(a, b) >= limit
            good[open_[~free]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            more = free & (np.maximum(rank_a, rank_b) >= 0)
            a, b, rank_a, rank_b, open_ = a[more], b[more], rank_a[more], rank_b[more], open_[more]
            first = rank_a > rank_b
            limit = np.where(first, rank_a, rank_b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good

    def _whole_tokens(self) -> np.ndarray:
        """Tokens whose own text is encoded as that one token."""
        whole = np.ones(len(self.rank), bool)
        made = np.flatnonzero(self.rank >= 0)
        made = made[np.argsort(self.rank[made])]
        whole[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        for token in made:
            whole[token] &= whole[self.left[token]] and whole[self.right[token]]
        return whole

    def propose(self, word: str) -> list[int]:
        """Tokens of the word by greedy longest match."""
        ids, found, start = self.ids, [], 0
        while start < len(word):
            rest = word[start : start + self.longest]
            end = self.prefixes.longest_prefix(rest)
            while (token := ids.get(rest[:end])) is None:
                end -= 1
            found.append(token)
            start += end
        return found

    def merge(self, word: str) -> list[int]:
        """Tokens of the word by its merges in order of rank, the leftmost of equal ranks first."""
        tokens: list[int | None] = [self.ids[c] for c in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        waiting = [(m[0], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if (m := self.merges.get(pair))]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            if tokens[i] is None or (j := after[i]) == len(tokens):
                continue
            found = self.merges.get((tokens[i], tokens[j]))
            if not found or found[0] != rank:
                continue
            tokens[i], tokens[j], after[i] = found[1], None, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens) and (m := self.merges.get((tokens[k], tokens[after[k]]))):
                    heapq.heappush(waiting, (m[0], k))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Exact tokens of many words at once; words are in the vocabulary's byte letters."""
        found = [self.propose(w) for w in words]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        word = np.repeat(np.arange(len(found)), [len(x) for x in found])
        inside = np.flatnonzero(word[1:] == word[:-1])
        crossed = inside[~self.compatible(flat[inside], flat[inside + 1])]
        for i in np.union1d(word[crossed], word[~self.whole[flat]]):
            found[i] = self.merge(words[i])
        return found


class TextEncoder:
    """Encodes texts block by block and remembers pieces of text that it has met."""

    def __init__(self, definition: str, remembered: int = 420_000, block_chars: int = 1 << 21):
        self.vocabulary = Vocabulary(definition)
        self.remembered, self.block_chars = remembered, block_chars
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def cut(text: str) -> list[str]:
        """The text in pieces that are encoded independently of one another."""
        if "  " in text or " \n" in text or "\n " in text or "\n\n" in text or UNUSUAL_SPACE.search(text):
            return WORD_GAP.split(text)
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def learn(self, pieces: Iterable[str]) -> None:
        split = {p: [w for w, _ in self.vocabulary.split_words(p)] if p else [] for p in pieces}
        words = list({w for ws in split.values() for w in ws if w not in self.words})
        for word, tokens in zip(words, self.vocabulary.encode_words(words)):
            self.words[word] = array("I", tokens).tobytes()
        self.pieces.update((p, b"".join([self.words[w] for w in ws])) for p, ws in split.items())

    def encode_block(self, texts: list[str]) -> list[bytes]:
        cut = [self.cut(t) for t in texts]
        self.learn(set(filterfalse(self.pieces.__contains__, chain.from_iterable(cut))))
        found = [b"".join(map(self.pieces.__getitem__, c)) for c in cut]
        if max(len(self.pieces), len(self.words)) > self.remembered:
            self.forget()
        return found

    def forget(self) -> None:
        """Give back the memory of all but short pieces and words."""
        self.pieces, self.words = short_words(self.pieces, self.remembered), short_words(self.words, self.remembered)

    def encode(self, texts: list[str | None], special_tokens: bool = True) -> Iterator[bytes]:
        """Packed ids of each text. With special_tokens, their strings in a text become their ids."""
        special = self.vocabulary.special_text if special_tokens else None
        for block in blocks(texts, self.block_chars):
            if special and any(special.search(t) for t in block):
                for text in block:
                    marks = [self.vocabulary.special[m].to_bytes(4, "little") for m in special.findall(text)]
                    parts = self.encode_block(special.split(text))
                    yield b"".join(chain.from_iterable(zip(parts, [*marks, b""])))
            else:
                yield from self.encode_block(block)

    def decode(self, packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4")
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def short_words(known: dict[str, bytes], most: int) -> dict[str, bytes]:
    """The short ones, which come again most often; none if these alone are over half of ``most``."""
    short = {word: ids for word, ids in known.items() if len(word) <= 7}
    return short if len(short) <= most // 2 else {}


def row_slices(batches: Iterator, rows: int = 1000) -> Iterator:
    """The same rows in smaller batches, so that few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch) or 1, rows):
            yield batch.slice(start, rows)


def blocks(texts: Iterable[str | None], chars: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters; a longer text has its own."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text or "") > chars:
            yield block
            block, held = [], 0
        block.append(text or "")
        held += len(text or "")
    if block:
        yield block


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for each Python worker and vocabulary."""
    return TextEncoder(definition)


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", special_tokens: bool = True) -> DataFrame:
    """Add the byte-pair ids of the whole text as packed little-endian unsigned 32-bit integers.

    An empty or null text has no ids. Texts of any length are encoded in full.
    With ``special_tokens``, the string of a special token inside a text
    becomes that token, as the tokenizers library does it by default.
    """
    send_code(df)
    definition = read_definition(tokenizer_file)

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(definition)
        for batch in batches:
            yield pa.concat_arrays([pa.array(encoder.encode(part.to_pylist(), special_tokens), pa.binary()) for part in row_slices([batch])])
        encoder.forget()

    return df.withColumn(ids, packed_ids(F.col(text)))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of packed ids, special tokens included; null ids give an empty text."""
    send_code(df)
    definition = read_definition(tokenizer_file)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(definition)
        for batch in batches:
            yield pa.concat_arrays([pa.array([encoder.decode(x) for x in part.to_pylist()], pa.string()) for part in row_slices([batch])])

    return df.withColumn(text, decoded(F.col(ids)))


def round_trip(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded", special_tokens: bool = True) -> DataFrame:
    """Add the packed ids of the whole text, as ``encode`` does, and the text that these ids decode to.

    Both come from one pass, so a task needs one Python worker and one
    vocabulary. A null or empty text has no ids and an empty decoded text.
    """
    send_code(df)
    definition = read_definition(tokenizer_file)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(definition)

        def converted(part: pa.Array) -> pa.Array:
            packed = list(encoder.encode(part.to_pylist(), special_tokens))
            back = pa.array(map(encoder.decode, packed), pa.string())
            return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), back], ["ids", "decoded"])

        for batch in batches:
            yield pa.concat_arrays([converted(part) for part in row_slices([batch])])
        encoder.forget()

    converted = df.withColumn("__both", both_ways(F.col(text)))
    return converted.withColumns({ids: F.col("__both.ids"), decoded: F.col("__both.decoded")}).drop("__both")


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer file's text, read once by the driver; it travels to the workers with the function."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()
