"""Detect licenses by matching digests of canonicalized text.

Canonicalization follows the SPDX matching guidelines: it lowercases the text, strips copyright lines, list
numbers, punctuation and whitespace, and normalizes spelling variants. A match must cover an entire unit: the whole
document, a block between blank lines, a comment paragraph or a line. Sentences that only mention a license
therefore do not match, and neither do licenses with modified terms.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.corpus import constant_array, let, row_key, whole_text
from duebook.llm.license_texts import ALL_RIGHTS_RESERVED, TERMS, iter_license_texts
from duebook.operators.relational import lookup_join
from duebook.workspace import materialize

MAX_BROADCAST_DIGESTS = 200_000

# Maps each spelling variant to its canonical form.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "v": "",
    "version": "",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n]*?"
_COPYRIGHT = r"(?:©|copyright\h*(?:©|\(c\)|[\[<]?(?:\d{4}|year|yyyy))|\(c\)\h*\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER = r"\d\d?[.)]\h"
_TOKEN = r"\p{L}+|\p{N}+|[&\n\f]"
_RESERVATION = "allrightsreserved"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the ``license``, ``terms`` and ``text`` of common licenses. Append rows to detect other licenses."""
    columns = ("license", "terms", "text")
    entries = [dict(zip(columns, entry)) for entry in iter_license_texts()]
    rows = constant_array(
        entries, "struct<license: string, terms: string, text: string>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows))


def scan(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, their strictest ``terms`` and a ``whole_text`` flag.

    ``whole_text`` is true if the entire document matches a license. Unmatched documents, including null and empty
    ones, get no licenses and null terms. Each row is matched on its own text, even if its id is null or duplicated.
    Text that the catalogue lists under two licenses matches both. "All rights reserved" is reported only if no
    license is granted, since the phrase often accompanies one.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    digests = catalogue.select(
        "license", "terms", _flatten_unit(_canonicalize(whole_text())).alias("form")
    )
    digests = digests.filter(F.col("form") != "").select(
        "license", "terms", F.sha2("form", 256).alias("digest")
    )
    digests = materialize(digests.distinct(), "license-digests")
    if digests.count() <= MAX_BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    units = docs.select(
        row_key(), let(_canonicalize(whole_text()), _extract_match_units).alias("units")
    )
    units = units.select("key", F.posexplode_outer("units")).withColumn(
        "digest", F.sha2("col", 256)
    )
    match = F.struct(
        F.array_position(F.lit(list(TERMS)), F.col("terms")).alias("strictness"),
        "terms",
        "license",
    )
    matched_docs = units.join(digests, "digest").groupBy("key")
    matched_docs = matched_docs.agg(
        F.collect_set(match).alias("matches"), (F.min("pos") == 0).alias("whole_text")
    )
    grants = F.filter("matches", lambda x: x["license"] != ALL_RIGHTS_RESERVED)
    matches = F.when(F.size(grants) > 0, grants).otherwise(
        F.coalesce("matches", F.array())
    )
    return lookup_join(docs.select(row_key()), matched_docs, ["key"]).select(
        "key.doc_id",
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        F.array_max(matches)["terms"].alias("terms"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
    )


def _canonicalize(text: Column) -> Column:
    """Normalize and concatenate tokens, marking line ends with a line feed and blank lines with a form feed."""
    spellings = F.map_from_arrays(
        F.lit(list(SPELLINGS)), F.lit(list(SPELLINGS.values()))
    )
    cleaned = F.regexp_replace(F.lower(text), r"\n\s*\n", "\n\f\n")
    cleaned = F.regexp_replace(
        cleaned, f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})", ""
    )
    tokens = F.regexp_extract_all(cleaned, F.lit(_TOKEN), 0)
    normalized = F.transform(
        tokens,
        lambda word: F.when(word.isin(*SPELLINGS), spellings[word]).otherwise(word),
    )
    return F.array_join(normalized, "")


def _flatten_unit(unit: Column) -> Column:
    """Remove a unit's line breaks, and strip "All rights reserved" unless it is the entire unit."""
    flattened = F.replace(F.replace(unit, F.lit("\n")), F.lit("\f"))
    return let(
        flattened,
        lambda text: F.when(text == _RESERVATION, text).otherwise(
            F.replace(text, F.lit(_RESERVATION))
        ),
    )


def _extract_match_units(canonical: Column) -> Column:
    """Return the distinct units to match: the whole text first, then its blocks, paragraphs and lines."""
    multiline = F.concat(
        F.array(canonical), F.split(canonical, "\f"), F.split(canonical, "\n[\n\f]")
    )
    return F.array_distinct(
        F.concat(
            F.transform(F.array_distinct(multiline), _flatten_unit),
            F.split(canonical, "\n"),
        )
    )
