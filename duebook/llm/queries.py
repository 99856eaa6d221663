"""Queries that run each corpus operator with production settings on the tables in one folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import (
    compression_classifier,
    decontamination,
    license_scan,
    pieces,
    quality_rules,
    secret_scan,
    simhash,
    suffix_dedup,
    toxicity,
    url_filter,
)
from duebook.llm.corpus import read_table, total
from duebook.llm.piece_lattice import load_vocabulary

# Crawl policy: maps a host (including its subdomains) and path prefix to a verdict.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best decodes to its text."""
    return pieces.encode_and_verify(
        read_table(spark, folder, "documents"), load_vocabulary()
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains an exact or edited benchmark item."""
    return decontamination.judge(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's duplicate spans of at least 100 bytes, with a digest of the deduplicated text."""
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        total(F.transform("spans", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by base kind and by ownership verdict."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(
            format_spans(filter_secrets("kind", *secret_scan.BASE_KINDS)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", name)).cast("long").alias(f"n_{name}s")
            for name in ("credential", "example")
        ),
    )


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids labeled as high quality, which define the target distribution for the quality rules."""
    return read_table(spark, folder, "labels").filter(F.col("quality") == 1)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, similarity to the trusted documents, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.judge(
        docs, quality_rules.fit_weights(docs, read_trusted_ids(spark, folder))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and contributing clauses. Training excludes the 20% holdout."""
    docs = read_table(spark, folder, "documents")
    return _to_predictions(
        toxicity.score(
            docs, toxicity.fit(docs, _read_training_labels(spark, folder, "toxic"))
        ),
        0.5,
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find known license texts and notices in each document."""
    return license_scan.scan(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the crawl policy, falling back to a blocklist of domains with unwanted names."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge(
        pages,
        url_filter.find_flagged_domains(pages),
        url_filter.build_rule_table(spark, URL_RULES),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's compression-based probability of high quality. Training excludes the 20% holdout."""
    docs = read_table(spark, folder, "documents")
    model = compression_classifier.fit(
        docs, _read_training_labels(spark, folder, "quality")
    )
    return _to_predictions(compression_classifier.score(docs, model), 0.3)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    prediction_cols = (
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
    return scored.select(
        "doc_id", *prediction_cols, *scored.drop("doc_id", "score").columns
    )
