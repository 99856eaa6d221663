"""Trimming, splitting and casting the fields of raw text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"
INTEGER = r"\A[+-]?[0-9]{1,9}\z"

# Match one field and its trailing comma: either fully quoted, or taken literally unless it opens an unclosed quote.
# Possessive quantifiers keep matching linear on very long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'\s*+"({_QUOTED_TEXT})"\s*+,|(?!\s*+"{_QUOTED_TEXT}\z)([^,]*+),'
_DOUBLED_QUOTE = r'((?:\nq|\G(?!\A))[^"\n]*+")"'


def trim(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return ~F.rlike(line, F.lit(r"\S"))


def split_plain(line: Column | str) -> Column:
    """Split a line on every comma, treating quotes as literal characters."""
    return F.split(line, ",")


def split_csv(line: Column | str) -> Column:
    """Split a CSV record into fields, returning an empty array if a quote is unclosed.

    Commas inside a double-quoted field are not delimiters, and a doubled quote there is an escaped quote. Any other
    quote is literal. For the few lines with quotes, each field's quoted and unquoted text is first prefixed with
    a marker (a line feed plus ``q`` or ``p``), which keeps the whole expression within Spark's generated code.
    """
    terminated = F.concat(line, F.lit(","))
    marked = F.regexp_replace(
        F.regexp_replace(terminated, _CSV_FIELD, "\nq$1\np$2"), _DOUBLED_QUOTE, "$1"
    )
    fields = F.split(F.replace(F.substr(marked, F.lit(3)), F.lit("\np")), "\nq")
    return (
        F.when(~F.contains(line, F.lit('"')), split_plain(line))
        .when(terminated.rlike(rf"\A(?:{_CSV_FIELD})*+\z"), fields)
        .otherwise(F.array())
    )


def trim_all(fields: Column) -> Column:
    """Trim every field in an array."""
    return F.transform(fields, trim)


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and one to nine digits as an int; return null for anything else."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)
