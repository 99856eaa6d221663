"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes the session, the previous stage's output, and the directory that contains the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns. The first stage drops null and empty
texts, the second drops duplicate rows, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.llm import decontamination, pieces, quality_rules, secret_scan, simhash
from duebook.llm.corpus import read_table, shuffle_cleanup
from duebook.llm.piece_lattice import load_vocabulary
from duebook.llm.queries import read_trusted_ids
from duebook.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive, or dissimilar to the documents labelled as high quality."""
    return quality_rules.filter_by_quality(
        docs, quality_rules.fit_weights(docs, read_trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (three-word shingles, Hamming distance of at most three)."""
    return simhash.deduplicate_documents(docs, shingle_words=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated_docs(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the value of every detected secret. No document is dropped."""
    return secret_scan.redact(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and decode them to verify the round trip."""
    return pieces.encode_and_verify(docs, load_vocabulary())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with shuffle_cleanup(spark):
            docs = materialize(result, name)
    return docs
