"""Near copies of documents by SimHash and multi-index hashing.

A fingerprint has a bit set where most of the text's word shingles have it set
in their hash, so texts that share most shingles differ in few bits. To find
all pairs within ``MAX_BITS`` differing bits, a fingerprint is cut in two
halves: of three differing bits, one half has at most one. Each half is
therefore looked up in a table of halves as it is and with each single bit
flipped, and the whole distance of every match is verified.

Exact copies share a fingerprint, and everything after fingerprinting works on
distinct fingerprints, so a group of copies costs no more than one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.components import components
from signal_lake.llm.storage import stored
from signal_lake.llm.workers import send_code

SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of the lower-cased words; letters outside A-Z stay as they are."""
    words = text.encode().lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    votes = np.zeros(64, np.int64)
    count = len(words) - length + 1
    for start in range(0, count, 1 << 16):
        part = words[start : start + (1 << 16) + length - 1]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in zip(*(part[k:] for k in range(length)))])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count).view(">i8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the text's fingerprint as a signed 64-bit number; a text without words has 0."""
    send_code(df)

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t or "", shingle_words) for t in texts.to_pylist()], pa.int64())

    return df.withColumn(fingerprint, prints(F.col(text)))


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (low, high) of distinct fingerprints that differ in at most ``max_bits`` of up to 3 bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one flipped bit find up to 3 differing bits")
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("print", 32).alias("key")),
        F.struct(F.lit(1).alias("half"), F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)).alias("key")),
    )
    table = prints.select("print", F.inline(halves))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit).cast("long") for bit in range(32)))
    ball = table.select(F.col("print").alias("near"), "half", "key", F.explode(flips).alias("flip")).select(
        "near", "half", F.col("key").bitwiseXOR(F.col("flip")).alias("key")
    )
    # The planner takes the ball to be as small as the table, and would broadcast it.
    matches = table.join(ball.hint("merge"), ["half", "key"]).where((F.col("print") < F.col("near")) & (distance(F.col("print"), F.col("near")) <= max_bits))
    return matches.select(F.col("print").alias("low"), F.col("near").alias("high"))


def groups(prints: DataFrame, doc_id: str = "doc_id", fingerprint: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """For each distinct fingerprint the smallest document id that near copies lead to, as (print, component_id)."""
    distinct = stored(prints.groupBy(F.col(fingerprint).alias("print")).agg(F.min(doc_id).alias("least_id")), "fingerprints")
    roots = components(near_pairs(distinct.select("print"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.join(least, "root").select("print", "component_id")


def find(df: DataFrame, text: str = "text", doc_id: str = "doc_id", max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row; component_id is the smallest id reachable over near copies.

    Texts without words are near copies of one another. Null ids count as
    rows but never name a component, unless it has no other id.
    """
    prints = stored(with_fingerprints(df.select(doc_id, text), text, shingle_words=shingle_words).select(doc_id, "fingerprint"), "document-fingerprints")
    return prints.join(groups(prints, doc_id, max_bits=max_bits).withColumnRenamed("print", "fingerprint"), "fingerprint").select(doc_id, "fingerprint", "component_id")


def drop_copies(df: DataFrame, text: str = "text", doc_id: str = "doc_id", max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, and any one of equal rows.

    The columns stay as they are. Rows are numbered once and stored with their
    number, so equal rows can be told apart.
    """
    numbered = stored(with_fingerprints(df.withColumn("__row", F.monotonically_increasing_id()), text, "__print", shingle_words), "numbered-documents")
    marks = numbered.select("__row", "__print", F.col(doc_id).alias("__id"))
    found = groups(marks, "__id", "__print", max_bits).withColumnRenamed("print", "__print")
    first = F.min_by("__row", F.struct(F.col("__id").isNull(), "__id", "__row"))
    kept = marks.join(found, "__print").groupBy("component_id").agg(first.alias("__row"))
    return numbered.join(kept.select("__row"), "__row", "left_semi").select(*df.columns)
