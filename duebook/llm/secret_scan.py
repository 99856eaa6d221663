"""Detect credentials and distinguish an owner's live secrets from widely copied examples.

Base candidates are always reported. Broader patterns catch more secrets but also sample keys and shared
identifiers, so their candidates are reported only if the value has few owners across the whole corpus.
Values leave the scanning task only as SHA-256 digests.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import iter_text_chunks
from duebook.llm.corpus import (
    ROW_KEY_SCHEMA,
    slices_outside_spans,
    merge_spans,
    row_key,
    row_struct,
    whole_text,
)
from duebook.operators.relational import lookup_join
from duebook.workspace import materialize

MASK = "[REDACTED]"
BASE_KINDS = ("assign", "access", "hex")

# Each pattern's only capture group is the secret value. Spans with the same start are listed in this order.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "provider": r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_|hf_)[\w-]{20,})",
    "bearer": r"\b(?:Bearer|Basic)\x20+([A-Za-z0-9+/_.=-]{16,})",
    "url_password": r"://[^\s:/@]+:([^\s:/@]{6,})@",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n\t ]{40,})-----END [A-Z ]*PRIVATE KEY-----",
    "opaque": r"([A-Za-z0-9+_]{32,}={0,2})",
}

_MIN_VALUE_CHARS = 6
_MIN_BITS_PER_CHAR = 2.5
# Substrings that indicate a placeholder rather than a real secret.
_PLACEHOLDER = re.compile(
    "example|sample|changeme|placeholder|dummy|your|xxxx|123456", re.IGNORECASE
)
_COMPILED = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
_MATCH_COLUMNS = (
    "kind",
    "start",
    "end",
    "first_byte",
    "end_byte",
    "digest",
    "live_looking",
)
_CANDIDATE_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, owner string, repository string, "
    "kind string, start long, end long, first_byte long, end_byte long, digest binary, live_looking boolean"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Provenance columns and the thresholds at which a value is classified as an example.

    By default each document is a repository owned by its source. A null counts as one more owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def classify_candidates(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each candidate's row ``key``, ``kind``, span, value ``digest``, ownership counts and ``verdict``.

    The verdict is ``example`` for a widely copied value, otherwise ``credential`` if it looks live and ``weak`` if
    not. ``reported`` flags base candidates and all credentials. Candidates from duplicate rows are deduplicated.
    """
    provenance = (
        F.col(ownership.owner).cast("string"),
        F.col(ownership.repository).cast("string"),
    )
    texts = docs.select(
        row_key(),
        provenance[0].alias("owner"),
        provenance[1].alias("repository"),
        whole_text(),
    )
    candidates = materialize(
        texts.mapInArrow(_scan, _CANDIDATE_SCHEMA), "secret-candidates"
    )
    repos_per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    counts = repos_per_owner.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    is_example = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("live_looking"), "credential")
        .otherwise("weak")
    )
    with_counts = lookup_join(
        candidates.drop("owner", "repository").distinct(), counts, ["digest"]
    )
    reported = F.col("kind").isin(*BASE_KINDS) | (verdict == "credential")
    return with_counts.withColumns({"verdict": verdict, "reported": reported}).drop(
        "live_looking"
    )


def scan(docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()) -> DataFrame:
    """Return each row's ``doc_id`` and reported ``secrets``, ordered by ``start`` and then by kind precedence.

    A secret's ``start`` and ``end`` are the code point offsets of its full match. Null and empty texts have no
    secrets. Each row gets the secrets of its own text, even if ids are null or duplicated. Empty input returns
    no rows.
    """
    precedence = F.array_position(F.lit(list(PATTERNS)), F.col("kind")).alias(
        "precedence"
    )
    secret = F.struct(
        "start", precedence, "end", "kind", "verdict", "n_owners", "n_repositories"
    )
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list(secret)),
        lambda entry: entry.dropFields("precedence"),
    )
    secrets = (
        classify_candidates(docs, ownership)
        .filter("reported")
        .groupBy("key")
        .agg(sorted_secrets.alias("secrets"))
    )
    joined = lookup_join(docs.select(row_key()), secrets, ["key"])
    return joined.select(
        "key.doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def redact(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig(), mask: str = MASK
) -> DataFrame:
    """Mask the value of each reported secret and update ``n_chars`` if present, preserving all rows and columns."""
    secrets = classify_candidates(docs, ownership).filter("reported")
    secrets = secrets.select(
        "key", F.col("first_byte").alias("start"), F.col("end_byte").alias("end")
    )
    spans = materialize(merge_spans(secrets, "key"), "secret-spans")
    joined = docs.select(
        row_key(), row_struct(), whole_text().cast("binary").alias("text")
    ).join(spans, "key", "left")
    masked = F.array_join(slices_outside_spans(F.col("text"), F.col("spans")), mask)
    redacted = F.col("row").withField("text", masked)
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", F.length(masked).cast(docs.schema["n_chars"].dataType)
        )
    return joined.select(
        F.when(F.col("spans").isNull(), F.col("row")).otherwise(redacted).alias("row")
    ).select("row.*")


def is_plausible_secret(value: str) -> bool:
    """Check whether a value mixes letters and digits, has enough Shannon entropy, and is not a placeholder."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    high_entropy = -sum(p * math.log2(p) for p in probabilities) >= _MIN_BITS_PER_CHAR
    return (
        high_entropy
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
        and not _PLACEHOLDER.search(value)
    )


def _find_candidates(text: str) -> Iterator[tuple]:
    """Yield base matches, plus broader matches whose value is not already covered by an earlier kind."""
    byte_offsets = np.flatnonzero(
        np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0 != 0x80
    )
    covered = np.zeros(len(text), bool)
    for kind, pattern in _COMPILED.items():
        for match in pattern.finditer(text):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= _MIN_VALUE_CHARS and (
                kind in BASE_KINDS or not covered[start:end].all()
            ):
                covered[start:end] = True
                digest = hashlib.sha256(value.encode()).digest()
                yield kind, *match.span(), int(byte_offsets[start]), int(
                    byte_offsets[end]
                ), digest, is_plausible_secret(value)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        # Prefilter with one combined regex, since nearly all texts contain no candidate.
        matched = chunk.filter(
            pc.match_substring_regex(chunk["text"], "|".join(PATTERNS.values()))
        )
        candidates = [
            (i, *fields)
            for i, text in enumerate(matched["text"].to_pylist())
            for fields in _find_candidates(text)
        ]
        if candidates:
            row_indices, *columns = map(pa.array, zip(*candidates))
            metadata = matched.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                [*metadata.columns, *columns],
                names=[*metadata.column_names, *_MATCH_COLUMNS],
            )
