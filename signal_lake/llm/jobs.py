"""Runnable jobs over a folder of tables: ``documents`` (doc_id, text, ...) and ``pages`` (page_id, url, ...).

Each job applies one operator to its whole table and returns a row for each
document, piece or page, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signal_lake.llm import byte_pair, credentials, fingerprints, languages, licenses, near_copies, packing, personal_data, quality, sharding, url_filter
from signal_lake.llm.storage import new_path, stored
from signal_lake.sources.tables import read_table

SHARDS = 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the given folder, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def digest(text: str | F.Column) -> F.Column:
    return F.sha2(F.col(text) if isinstance(text, str) else text, 256)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair ids of every text and the text that they decode to."""
    decoded = byte_pair.round_trip(documents(spark, root).select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return decoded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), digest("token_ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256")
    )


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in random order in 16 shards whose row counts differ by at most one."""
    shuffled = sharding.shuffle_into_shards(documents(spark, root), new_path(spark, "shuffled-documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return shuffled.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers, accounts and personal links in every text."""
    found = personal_data.find(documents(spark, root).select("doc_id", "text")).drop("text")
    base = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base), digest(personal_data.joined_spans(F.col("spans"), base)).alias("base_sha256"), personal_data.joined_spans(F.col("spans")).alias("spans")
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repeats in every text, and whether it passes all quality rules."""
    judged = quality.judge_with_counts(documents(spark, root).select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality.COUNTS, failed.alias("base_failed"), "kept")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, access keys, long hex strings and other random strings near sensitive words."""
    found = credentials.find(documents(spark, root).select("doc_id", "text")).drop("text")
    base = credentials.KINDS[:3]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base), digest(personal_data.joined_spans(F.col("spans"), base)).alias("base_sha256"), personal_data.joined_spans(F.col("spans")).alias("spans")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(documents(spark, root).select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    found = near_copies.find(documents(spark, root))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address may be crawled, and the rule that says so."""
    judged = url_filter.judge(read_table(spark, root, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, how far an edit moves it, and how near the next document is.

    For every hundredth id, ``n_near`` counts the other documents at most three bits away.
    """
    compared = stored(fingerprints.compare_with_edits(documents(spark, root)), "edited-fingerprints")
    own = F.col("fingerprint")
    copies = compared.groupBy(own.alias("print")).agg(F.count("*").alias("copies"))
    queries = compared.where(F.col("doc_id") % 100 == 0).select(own.alias("print")).distinct()
    near = fingerprints.find_near(copies.select("print"), queries).join(copies, "print")
    counts = near.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_near"))
    return compared.join(counts, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_hex(own).alias("fingerprint"), fingerprints.as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("edited_fingerprint")).alias("near_edited"), fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("n_near")).alias("n_near"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or contains, and where their names stand."""
    found = licenses.scan(documents(spark, root).select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """The most likely language of every document, from a model that never saw a fourth of them.

    Documents held out, as ``held_out`` tells, are those whose id has a CRC-32 of two modulo four.
    """
    docs = documents(spark, root).select("doc_id", "text", "lang").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = languages.fit(docs.where(~F.col("held_out")))
    return languages.identify(docs.drop("lang"), model, language="lang_pred").select("doc_id", "held_out", "lang_pred", "score")
