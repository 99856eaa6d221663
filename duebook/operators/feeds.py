"""Between lines of text and records. Lines come in a ``raw_line`` column, and no record spans two.

A row that cannot be converted is never dropped: it gets a ``reason``, which is null for good rows.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import parse_day_first, parse_month
from duebook.functions.text import (
    is_blank,
    null_if_empty,
    parse_integer,
    split_csv,
    split_plain,
    trim,
    trim_all,
)
from duebook.layouts import LOANS, SPENDING, FieldType, Layout
from duebook.operators.relational import with_columns_once
from duebook.workspace import materialize

_PARSERS = {
    FieldType.ID: null_if_empty,
    FieldType.TEXT: null_if_empty,
    FieldType.COUNT: parse_integer,
    FieldType.MONEY: lambda text: parse_integer(text).cast("long"),
    FieldType.DATE: parse_day_first,
    FieldType.MONTH: parse_month,
}

# The kinds of field that must have a value, under the reason given when one has none, in order of precedence.
_REQUIRED_FIELD_TYPES = {
    "id": (FieldType.ID,),
    "number": (FieldType.COUNT, FieldType.MONEY),
    "date": (FieldType.DATE, FieldType.MONTH),
}

# The fields of both feeds by name, and the name by which a header tells each feed, in order of precedence.
NAMED_FIELDS = {field.name: field for field in (*LOANS.fields, *SPENDING.fields)}
_FEED_MARKER_COLUMNS = {LOANS.feed: "due_date", SPENDING.feed: "month"}

# Inferred column types from narrowest to widest, each with the values it holds.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?[0-9]++(\.[0-9]++)?\z",
    "string": "",
}


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    quoted: bool = True,
    only: Sequence[str] | None = None,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """The lines with the layout's fields as typed columns, and the ``reason`` to reject each, if any.

    Args:
        lines: Data lines, without headers or blank lines.
        layout: The fields that each line must have.
        quoted: Whether double quotes protect commas, or are ordinary characters.
        only: The fields to return, by default all. The others just have to be there.
        required: The fields whose faults reject a line, by default every id, number and date returned.
    """
    fields = {
        index: field
        for index, field in enumerate(layout.fields)
        if only is None or field.name in only
    }
    typed = (
        lines.withColumn(
            "values", split_csv("raw_line") if quoted else split_plain("raw_line")
        )
        .withColumns(
            {
                field.name: trim(F.get("values", index))
                for index, field in fields.items()
            }
        )
        .withColumns(
            {
                field.name: _PARSERS[field.kind](F.col(field.name))
                for field in fields.values()
            }
        )
    )
    failures = (
        F.when(F.col(field.name).isNull(), reason)
        for reason, kinds in _REQUIRED_FIELD_TYPES.items()
        for field in fields.values()
        if field.kind in kinds and (required is None or field.name in required)
    )
    wrong_count = F.when(F.size("values") != len(layout.fields), "field_count")
    return typed.withColumn("reason", F.coalesce(wrong_count, *failures)).drop("values")


def parse_calendar_lines(lines: DataFrame) -> DataFrame:
    """The lines with the ``month`` of the date before their first comma, and the ``reason`` where there is none."""
    months = lines.withColumn(
        "month", parse_month(trim(F.substring_index("raw_line", ",", 1)))
    )
    return months.withColumn("reason", F.when(F.col("month").isNull(), "date"))


def parse_header_layout(header: str) -> dict[str, Column]:
    """What a CSV header says: its ``feed`` if any, its ``width``, and the first ``places`` of ``NAMED_FIELDS``."""
    names = trim_all(split_csv(header))
    return {
        "feed": F.coalesce(
            *(
                F.when(F.array_contains(names, name), feed)
                for feed, name in _FEED_MARKER_COLUMNS.items()
            )
        ),
        "width": F.size(names),
        "places": F.transform(
            F.lit(list(NAMED_FIELDS)),
            lambda name: F.array_position(names, name).cast("int") - 1,
        ),
    }


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Lines that carry their ``header_layout``, with every named field typed and the ``reason`` to reject each.

    A field that is absent or empty is null, which only ``customer_id`` may not be. Every line of a file whose
    header tells no feed is rejected, the header too.
    """
    data = lines.filter(~F.col("is_header") | F.col("feed").isNull()).withColumn(
        "values", split_csv("raw_line")
    )
    texts = {
        f"raw_{name}": trim(F.get("values", F.col("places")[at]))
        for at, name in enumerate(NAMED_FIELDS)
    }
    parsed = {
        name: _PARSERS[field.kind](F.col(f"raw_{name}"))
        for name, field in NAMED_FIELDS.items()
    }
    malformed = (
        F.when(F.col(name).isNull() & (F.col(f"raw_{name}") != ""), reason)
        for reason in ("number", "date")
        for name, field in NAMED_FIELDS.items()
        if field.kind in _REQUIRED_FIELD_TYPES[reason]
    )
    misshapen = (
        F.when(F.col("feed").isNull(), "unknown_header")
        .when(F.size("values") == 0, "unclosed_quote")
        .when(F.size("values") > F.col("width"), "field_count")
        .when(F.col("customer_id").isNull(), "id")
    )
    typed = data.withColumns(texts).withColumns(parsed)
    reason = F.coalesce(misshapen, *malformed).alias("reason")
    return typed.select("file_name", "feed", *NAMED_FIELDS, "raw_line", reason)


def classify_lines(numbered_lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line of a feed as a ``header``, ``blank``, ``accepted`` or ``rejected``, with the reason."""
    outcome = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("reason").isNull(), "accepted")
        .when(is_blank("raw_line"), "blank")
        .otherwise("rejected")
    )
    return parse_lines(numbered_lines, layout).select(
        F.lit(layout.feed).alias("feed"),
        "file_name",
        "line_no",
        outcome.alias("outcome"),
        "reason",
        "raw_line",
    )


def infer_columns(numbered_lines: DataFrame) -> DataFrame:
    """Each CSV file's column names, the narrowest type that holds each column, and its number of values.

    Columns named ``*_id`` stay text, which keeps leading zeros. Repeated headers and lines with another
    number of fields than the header are not data.
    """
    records = with_columns_once(numbered_lines, values=trim_all(split_csv("raw_line")))
    first_lines = (
        records.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min("values").alias("header"))
    )
    # Once their size is known, the headers are broadcast if they are small, and the lines are not shuffled.
    headers = materialize(first_lines, "headers")
    cells = (
        records.join(headers, "file_name")
        .filter(
            (F.size("values") == F.size("header"))
            & (F.col("values") != F.col("header"))
        )
        .select("file_name", F.posexplode("values").alias("position", "value"))
        .filter(F.col("value") != "")
    )
    width = F.coalesce(
        *(
            F.when(F.col("value").rlike(values), index)
            for index, values in enumerate(_TYPE_PATTERNS.values())
        )
    )
    seen = cells.groupBy("file_name", "position").agg(
        F.max(width).alias("width"), F.count("*").alias("non_null")
    )
    columns = headers.select(
        "file_name", F.posexplode("header").alias("position", "column_name")
    )
    inferred = F.when(
        ~F.col("column_name").endswith("_id"),
        F.get(F.lit(list(_TYPE_PATTERNS)), "width"),
    )
    return columns.join(seen, ["file_name", "position"], "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        F.coalesce(inferred, F.lit("string")).alias("inferred_type"),
        F.coalesce("non_null", F.lit(0)).alias("non_null"),
    )


def format_lines(
    rows: DataFrame, names: Sequence[str], separator: str, reserved: str
) -> DataFrame:
    """Add the named columns as one unquoted ``line``, in which a null is an empty field.

    ``reason`` names the first column that holds one of the ``reserved`` characters.
    """
    clashes = (
        F.when(
            F.col(name).rlike(f"[{re.escape(reserved)}]"),
            f"reserved character in {name}",
        )
        for name, data_type in rows.select(*names).dtypes
        if data_type == "string"
    )
    values = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in names)
    return rows.withColumns(
        {"line": F.concat_ws(separator, *values), "reason": F.coalesce(*clashes)}
    )


def schema_violation(layout: Layout) -> Column:
    """Why a row cannot be written under the layout's Avro schema; null if it can."""
    nulls = (F.when(F.col(name).isNull(), f"null in {name}") for name in layout.names)
    unknown_symbols = (
        F.when(
            ~F.col(field.name).isin(*field.symbols), f"unknown symbol in {field.name}"
        )
        for field in layout.fields
        if field.symbols
    )
    return F.coalesce(*nulls, *unknown_symbols)
