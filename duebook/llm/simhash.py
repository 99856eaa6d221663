"""Group near-duplicate documents whose SimHash fingerprints are connected by small Hamming distances."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.batches import iter_text_chunks
from duebook.llm.corpus import doc_id, ordinal, row_struct
from duebook.llm.pigeonhole import find_lower_neighbours, plan_search
from duebook.operators.components import connected_components
from duebook.operators.relational import lookup_join
from duebook.workspace import materialize

_SEED = 42
_MAX_BUFFERED_LINKS = 2**20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the XXH64 hashes of a text's word shingles, including duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer words than a shingle is
    treated as one shingle, and a text without words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``ordinal``, ``fingerprint`` and ``component_id`` (its group's lowest ordinal).

    Groups are the connected components of fingerprints within Hamming distance ``distance``. Only distinct
    fingerprints are searched, so exact duplicates add no search cost. Null and empty texts have a fingerprint of
    zero and are matched like any other. The ordinal is the id; rows without one get a number that sorts after
    all ids. Duplicate rows are preserved, and empty input returns no rows.
    """
    texts = docs.select(
        doc_id(), ordinal(), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    fingerprinted = texts.mapInArrow(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "doc_id long, ordinal long, fingerprint long",
    )
    fingerprinted = materialize(fingerprinted, "fingerprints")
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("ordinal").alias("first")),
        "fingerprint-classes",
    )
    distinct = nodes.select("fingerprint")
    edges = find_lower_neighbours(distinct, plan_search(distinct, distance)).mapInArrow(
        _reduce_to_spanning_links, "one long, other long"
    )
    # A retried task may emit different star graphs, so materialize the edges before a shuffle can mix two attempts.
    components = connected_components(
        materialize(edges, "fingerprint-links")
    ).withColumnRenamed("node", "fingerprint")
    min_ordinals = (
        components.join(nodes, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("lowest"))
    )
    labels = nodes.join(
        lookup_join(components, min_ordinals, ["component"]), "fingerprint", "left"
    )
    labels = labels.select(
        "fingerprint", F.coalesce("lowest", "first").alias("component_id")
    )
    return lookup_join(fingerprinted, labels, ["fingerprint"]).select(
        *fingerprinted.columns, "component_id"
    )


def deduplicate_documents(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return the row with the lowest id in each near-duplicate group, with all its columns.

    Rows that share an id count as one document, and only one of them is retained.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, distance)
    canonical_ordinals = groups.filter(
        F.col("ordinal") == F.col("component_id")
    ).select("ordinal")
    canonical_docs = docs.select(ordinal(), row_struct()).join(
        canonical_ordinals, "ordinal", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("ordinal").orderBy(F.xxhash64("row.text"))
    )
    return (
        canonical_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _reduce_to_spanning_links(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to star graphs with the same connectivity, so dense groups never emit all pairs."""
    edge_buffer, edge_count = [], 0
    for batch in batches:
        neighbours = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        edge_buffer.append(np.stack([sources, neighbours.flatten().to_numpy()]))
        edge_count += len(sources)
        if edge_count >= _MAX_BUFFERED_LINKS:
            yield _union_find(np.hstack(edge_buffer))
            edge_buffer, edge_count = [], 0
    if edge_buffer:
        yield _union_find(np.hstack(edge_buffer))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorized union-find: attach each edge's higher root to its lower one, compress paths, and repeat."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return pa.record_batch({"one": nodes, "other": nodes[roots]})
