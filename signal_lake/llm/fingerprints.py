"""Document fingerprints whose distance follows the documents' likeness (SimHash).

Each distinct word is hashed to 128 bits and votes on every bit of the
fingerprint, for it where its own bit is set and against it elsewhere, with a
weight that grows with the word's count and length. ``find_near`` looks up all
fingerprints within a few bits: of three differing bits, at least one of four
32-bit blocks has none, so four tables, each keyed by another block, find them.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from signal_lake.llm.workers import send_code

PRINT = StructType([StructField("high", LongType()), StructField("low", LongType())])
BITS, RADIUS = 128, 3


def text_fingerprint(text: str) -> tuple[int, int]:
    """Two signed 64-bit halves; a text without words has 0 and 0."""
    counts = Counter(text.encode().lower().split())
    if not counts:
        return 0, 0
    number = np.fromiter(counts.values(), np.float64, len(counts))
    length = np.fromiter(map(len, counts), np.float64, len(counts))
    weight = np.sqrt(number) * np.maximum(length - 3, 0.1)  # short words are common to all texts
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, counts)), np.uint8).reshape(-1, 16)
    votes = np.zeros(BITS)
    for start in range(0, len(weight), 1 << 14):
        part = slice(start, start + (1 << 14))
        votes += weight[part] @ np.unpackbits(hashes[part], axis=1)
    high, low = np.packbits(votes * 2 > weight.sum()).view(">i8")
    return int(high), int(low)


@F.arrow_udf(PRINT)
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text; null counts as empty."""
    kind = pa.struct([("high", pa.int64()), ("low", pa.int64())])
    return pa.array([dict(zip(("high", "low"), text_fingerprint(t or ""))) for t in texts.to_pylist()], kind)


def as_hex(prints: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(prints["high"]), 16, "0"), F.lpad(F.hex(prints["low"]), 16, "0")))


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about a half for texts with nothing in common."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def find_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (query, print) of distinct fingerprints at most ``radius`` bits apart, equal ones included.

    Both tables have one column ``print`` of distinct fingerprints. A pair that
    several tables find is returned once.
    """
    if not 0 <= radius <= 3:
        raise ValueError("four blocks find up to 3 differing bits")

    def keyed(table: DataFrame, name: str) -> DataFrame:
        block = [f(F.col("print")[half]) for half in ("high", "low") for f in (lambda x: F.shiftrightunsigned(x, 32), lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)))]
        return table.select(F.col("print").alias(name), F.posexplode(F.array(*block)).alias("block", "key"))

    matches = keyed(queries, "query").join(keyed(prints, "print"), ["block", "key"])
    return matches.where(distance(F.col("query"), F.col("print")) <= radius).select("query", "print").distinct()


def with_next_text(df: DataFrame, doc_id: str, text: str, following: str, block: str) -> DataFrame:
    """Add the next row's text in the order of ids; the last row is followed by the first.

    Ids are cut into ranges, and the first row of each range also goes to the
    range before it, so no task sees more than its own range. Rows with equal
    ids are ordered by text. The added column ``block`` names the range and
    ``place`` the row's place in it; ``follower`` marks the copied rows, which
    callers drop after use.
    """
    ids = df.select(F.coalesce(doc_id, F.lit(-(1 << 63))).cast("long").alias("id"))
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One number for each range; the ranges don't grow with the table.
    firsts = np.array(sorted(r[1] for r in ids.repartitionByRange(ranges, "id").groupBy(F.spark_partition_id()).agg(F.min("id")).collect()), np.int64)

    @F.arrow_udf("array<struct<block:int,follower:boolean>>")
    def places(batch: pa.Array) -> pa.Array:
        found = []
        for i, at in zip(values := batch.to_numpy(zero_copy_only=False), np.searchsorted(firsts, values, "right") - 1):
            own = [{"block": int(at), "follower": False}]
            found.append(own + [{"block": int(at - 1) % len(firsts), "follower": True}] if i == firsts[at] else own)
        return pa.array(found, pa.list_(pa.struct([("block", pa.int32()), ("follower", pa.bool_())])))

    send_code(df)
    order = F.coalesce(doc_id, F.lit(-(1 << 63))).cast("long")
    placed = df.withColumn("__order", order).withColumn("__place", F.explode(places("__order")))
    placed = placed.withColumns({block: F.col("__place.block"), "follower": F.col("__place.follower")})
    in_order = Window.partitionBy(block).orderBy("follower", "__order", text)
    return placed.withColumns({following: F.lead(text).over(in_order), "place": F.row_number().over(in_order)}).drop("__place", "__order")


def compare_with_edits(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited text and of the next text.

    The edited text is the text with its last half (rounded down, in code
    points) replaced by as many characters from the start of the next text.
    Null texts count as empty. A single row is followed by itself.
    """
    whole = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    paired = with_next_text(whole, "doc_id", "text", "next_text", "block")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    prints = paired.withColumn("edited", edited).select(
        "doc_id", "block", "follower", "place", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
    )
    in_order = Window.partitionBy("block").orderBy("place")
    return prints.withColumn("next_fingerprint", F.lead("fingerprint").over(in_order)).where(~F.col("follower")).drop("block", "follower", "place")
