"""Column expressions and joins shared by the corpus operators."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def whole_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def row_key() -> Column:
    """Return the null-safe join key for per-row results. Rows share a key only if both id and text are equal."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("key")


def ordinal() -> Column:
    """Return a document's sort key: its id or, if that is null, a hash of its text mapped above 2**62."""
    fallback_id = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(2**62))
    return F.coalesce(F.col("doc_id").cast("long"), fallback_id).alias("ordinal")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with operator columns. Select ``row.*`` to unpack."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order array function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal, sent to the JVM as one JSON string that the optimizer constant-folds."""
    return F.from_json(
        F.lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals into a sorted ``spans`` array per ``key``."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_groups = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    span_groups = span_groups.groupBy(key, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return span_groups.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def slices_outside_spans(data: Column, spans: Column) -> Column:
    """Return the byte slices before, between and after merged ``spans`` as unvalidated strings for concatenation."""

    def extract_slices(buffer: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"]).cast("array<int>")
        ends = F.concat(spans["start"], F.array(F.length(buffer))).cast("array<int>")
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(buffer, start + 1, end - start).cast(
                "string"
            ),
        )

    return let(data, extract_slices)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config value for actions in the ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each action's shuffle files as soon as it completes."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
