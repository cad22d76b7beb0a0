"""Small files that name the current version of a table, switched in one step."""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_current"


def file_system(spark: SparkSession, path: str):
    """The path and its file system as the cluster sees them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_marker(spark: SparkSession, table_dir: str) -> str | None:
    p, fs = file_system(spark, f"{table_dir}/{MARKER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip() or None
    finally:
        stream.close()


def write_marker(spark: SparkSession, table_dir: str, version: str) -> None:
    """Write the marker under another name, then rename it over the old one."""
    jvm = spark.sparkContext._jvm
    tmp, fs = file_system(spark, f"{table_dir}/{MARKER}.{version}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    final, _ = file_system(spark, f"{table_dir}/{MARKER}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, final, options)
