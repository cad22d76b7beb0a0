"""A global shuffle of a table that is larger than memory, into shards of equal row counts.

Two passes. The first scatters rows uniformly over buckets by a seeded hash;
there are so many buckets that each fits in a task's memory. The second takes
one bucket at a time, puts its rows in random order with a seeded
Fisher-Yates shuffle and writes it. Buckets laid end to end are the shuffled
table, and each shard is an equal share of that sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from signal_lake.llm.workers import send_code

BUCKET_BYTES = 32 << 20
BUCKET, PLACE = "shuffle_bucket", "shuffle_place"


def scatter(df: DataFrame, text: str, seed: int, bucket_bytes: int) -> DataFrame:
    """Deal rows over memory-sized buckets, one partition for each bucket.

    The hash takes in the source partition, so many copies of one row are
    spread too, and a repeated task deals its rows as before.
    """
    total = df.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).head()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    content = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c, kind in df.dtypes if kind in ("bigint", "int", "string")], F.spark_partition_id())
    return df.withColumn(BUCKET, F.pmod(content, F.lit(buckets)).cast("int")).repartitionById(buckets, F.col(BUCKET))


def fisher_yates(rows: int, seed: int, bucket: int) -> np.ndarray:
    """A random order of so many rows; numpy shuffles in place by Fisher and Yates' method."""
    order = np.arange(rows)
    np.random.default_rng((seed, bucket)).shuffle(order)
    return order


def shuffle_into_shards(
    df: DataFrame, path: str, shards: int, text: str = "text", seed: int = 7, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write the table in random order to ``path`` and return it with each row's ``shard`` and ``slot``.

    Shards are numbered from 0, slots from 0 without gaps within each shard,
    and the row counts of two shards differ by at most one. Every row is kept
    as it is: nulls, empty and repeated rows too. An empty table gives an empty
    result. Rows read back from ``path`` are those written, so a lost executor
    costs only the buckets it was writing.
    """
    send_code(df)
    df = df.drop("shard", "slot", BUCKET, PLACE)
    dealt = scatter(df, text, seed, bucket_bytes)
    schema = StructType([*dealt.schema.fields, StructField(PLACE, LongType())])

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(held) if (held := list(batches)) else None
        if bucket is None or not len(bucket):
            return
        order = fisher_yates(len(bucket), seed, bucket[BUCKET][0].as_py())
        for start in range(0, len(order), 2000):
            part = bucket.take(pa.array(order[start : start + 2000]))
            part = part.append_column(PLACE, pa.array(np.arange(start, start + len(part))))
            yield from part.combine_chunks().to_batches()

    dealt.mapInArrow(shuffled, schema).write.parquet(path)
    return read_shards(df.sparkSession.read.schema(schema).parquet(path), shards)


def read_shards(written: DataFrame, shards: int) -> DataFrame:
    """Number the written rows: a bucket starts where the buckets before it end."""
    counts = written.groupBy(BUCKET).agg(F.count("*").alias("rows"))
    # One row for each bucket, not for each record, so one task can add them up.
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        BUCKET, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("bucket_start"), F.sum("rows").over(Window.partitionBy()).alias("all_rows")
    )
    place = F.col("bucket_start") + F.col(PLACE)
    least, larger = F.expr(f"all_rows div {shards}"), F.expr(f"all_rows % {shards}")
    in_larger = place < larger * (least + 1)
    shard = F.when(in_larger, F.floor(place / (least + 1))).otherwise(larger + F.floor((place - larger * (least + 1)) / F.greatest(least, F.lit(1))))
    start = shard * least + F.least(shard, larger)
    # One row for each bucket of BUCKET_BYTES, 3 million for 100 TB, is small enough to broadcast.
    return (
        written.join(F.broadcast(starts), BUCKET)
        .withColumn("shard", shard.cast(IntegerType()))
        .withColumn("slot", place - start)
        .drop(BUCKET, PLACE, "bucket_start", "all_rows")
    )
