"""Line-based text file I/O. Reads split large files across tasks, and each write task produces its own shard."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from duebook.functions.text import WHITE_SPACE, is_blank
from duebook.sources.files import first_lines
from duebook.workspace import materialize

# Only Spark's CSV sink writes a header per file. Setting all its special characters to the line feed, which no
# line contains, makes it write each line verbatim.
_WHOLE_LINES = {
    "sep": "\n",
    "quote": "\n",
    "escape": "\n",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def file_name(encoded_path: Column | str) -> Column:
    """Extract the decoded file name from the URI-encoded path that Spark reports."""
    return F.url_decode(
        F.replace(F.substring_index(encoded_path, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("raw_line"),
    )


def _with_split_start_flag(lines: DataFrame) -> DataFrame:
    """Add an ``opens_split`` flag marking the first line of each file split. ``lines`` must be in scan order.

    No Spark expression can access the previous row without a shuffle, so this uses an Arrow UDF, which receives
    only one hash per line rather than the text.
    """

    @F.arrow_udf("boolean")
    def is_split_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in batches:
            split_hashes = batch.to_numpy()
            yield pa.array(
                np.append(
                    split_hashes[0] != previous_hash,
                    split_hashes[1:] != split_hashes[:-1],
                )
            )
            previous_hash = split_hashes[-1]

    flagged_df = lines.withColumn(
        "opens_split",
        is_split_start.asNondeterministic()(
            F.xxhash64("file_path", "file_block_start")
        ),
    )
    # Making raw_line depend on the flag stops Spark from pushing later filters on it below the UDF.
    return flagged_df.withColumn(
        "raw_line", F.when(F.col("opens_split").isNotNull(), F.col("raw_line"))
    )


def read_lines_with_header_flag(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Return ``file_name``, ``raw_line`` and ``is_header``, dropping blank lines unless they are first in a file."""
    is_header = F.col("opens_split") & (F.col("file_block_start") == 0)
    lines = _with_split_start_flag(_read_lines(reader, path)).filter(
        is_header | ~is_blank("raw_line")
    )
    return lines.select(
        file_name("file_path").alias("file_name"),
        "raw_line",
        is_header.alias("is_header"),
    )


def read_data_lines(
    reader: DataFrameReader | DataStreamReader, path: str, header: bool = True
) -> DataFrame:
    """Return ``file_name`` and ``raw_line``, skipping lines that are empty or only ASCII whitespace.

    If ``header`` is true, the first line of each file is also skipped.
    """
    if header:
        return (
            read_lines_with_header_flag(reader, path)
            .filter(~F.col("is_header"))
            .drop("is_header")
        )
    lines = _read_lines(reader, path).filter(~is_blank("raw_line"))
    return lines.select(file_name("file_path").alias("file_name"), "raw_line")


def _extract_headers(
    lines: DataFrame, path: str, from_header: dict[str, Column]
) -> DataFrame:
    """Materialize each file's ``header``, the first line of a split starting at or before byte ``header_split``.

    Headers are read from the start of each file, falling back to a scan of ``lines`` only if a file is left unread.
    """
    observation = Observation()
    # Rebalance, because one small file per task would make the headers look too large to broadcast.
    first_lines_df = first_lines(lines.sparkSession, path).hint("rebalance")
    first_lines_df = first_lines_df.observe(
        observation, F.count_if("unread").alias("unread")
    )
    # A line that starts exactly on a split boundary is read with the earlier split.
    header_split = F.greatest(F.col("offset") - 1, F.lit(0)).alias("header_split")
    headers = first_lines_df.filter(F.col("line").isNotNull()).select(
        "file_path", header_split, F.col("line").alias("header")
    )
    materialized_headers = materialize(headers.withColumns(from_header), "headers")
    if not observation.get["unread"]:
        return materialized_headers
    first_line = F.min(
        F.struct(
            F.col("file_block_start").alias("header_split"),
            F.col("raw_line").alias("header"),
        )
    )
    headers = (
        lines.filter("opens_split")
        .groupBy("file_path")
        .agg(first_line.alias("first"))
        .select("file_path", "first.*")
    )
    return materialize(headers.withColumns(from_header), "headers")


def read_lines_with_headers(
    spark: SparkSession, path: str, **from_header: Column
) -> DataFrame:
    """Return ``file_name``, ``raw_line`` and ``is_header`` for non-blank lines. The first in a file is its header.

    ``from_header`` defines extra columns derived from the ``header`` column. They are computed once per file and
    joined to its lines, using a broadcast join if Spark estimates they are small enough.
    """
    lines = _with_split_start_flag(
        _read_lines(spark.read, path).filter(~is_blank("raw_line"))
    )
    joined_df = lines.join(_extract_headers(lines, path, from_header), "file_path")
    is_header = F.col("opens_split") & (
        F.col("file_block_start") <= F.col("header_split")
    )
    file_name_col = file_name("file_path").alias("file_name")
    return joined_df.select(
        file_name_col, "raw_line", is_header.alias("is_header"), *from_header
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``raw_line`` for every line under a path, including headers and blanks.

    A line's number is its position within its split plus the line count of the file's earlier splits, so no file
    has to be read by a single task. The positions are materialized first, because a second scan might split the
    files differently if executors are added or removed.
    """
    split_keys = ["file_path", "file_block_start"]
    scanned_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("value").alias("raw_line"),
        *(F.col(f"_metadata.{name}") for name in split_keys),
        F.monotonically_increasing_id().alias("position"),
    )
    lines = materialize(scanned_df, "lines")
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    line_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
        )
    )
    return lines.join(materialize(line_offsets, "line-offsets"), split_keys).select(
        file_name("file_path").alias("file_name"),
        (F.col("position") + F.col("shift")).alias("line_no"),
        "raw_line",
    )


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return rows.toDF(*(name.strip(WHITE_SPACE) for name in rows.columns))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a layout, using header names and inferred types. Intended for exploration.

    Columns named ``*_id`` are read as strings, since schema inference would drop their leading zeros.
    """
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": True,
        "ignoreTrailingWhiteSpace": True,
    }
    inferred_df = normalize_headers(spark.read.csv(path, inferSchema=True, **options))
    schema = ", ".join(
        f"`{name}` {'string' if name.endswith('_id') else dtype}"
        for name, dtype in inferred_df.dtypes
    )
    return spark.read.csv(path, schema=schema, **options)


def write_lines(lines: DataFrame, path: str, header: str) -> None:
    """Write a single-column DataFrame to a new folder as UTF-8 ``.csv`` shards that each start with ``header``."""
    lines.toDF(header).write.options(header=True, comment="\n", **_WHOLE_LINES).csv(
        path
    )
