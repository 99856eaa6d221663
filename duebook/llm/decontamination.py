"""Detect exact and edited copies of benchmark items in training text by seeding on rare n-grams and aligning.

Matching ignores case and punctuation. The corpus is scanned twice: once to count the words used in the items and
once to extract the passages around seed hits. Only those passages are materialized and joined to items, so full
documents are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.alignment import MATCH, align
from duebook.llm.batches import Words, ngram_hashes, iter_text_chunks
from duebook.llm.corpus import ROW_KEY_SCHEMA, row_key, row_struct, whole_text
from duebook.operators.relational import lookup_join
from duebook.workspace import materialize

_BLOOM_SHIFTS = (36, 18, 0)
_MAX_BLOOM_BITS = 2**28
# Smoothing term added to the corpus size so that a small corpus does not inflate word frequencies.
_UNSEEN_WORDS = 10**6


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of ``seed_words`` words is rare if the product of its words' corpus frequencies is below
    ``2 ** -rarity_bits``. The n-gram's own count is not used, because a widely copied leak would look common.
    Each item's ``min_seeds`` rarest n-grams are always used as seeds, so no verbatim copy is missed.

    An alignment scores +2 per matched word and -1 per substitution, insertion or deletion. It is a leak if it
    reaches the score of an exact copy of a ``share`` fraction of the item. That length is clamped between
    ``min_words`` and ``enough_words``, and never exceeds the item's length.
    """

    seed_words: int = 3
    rarity_bits: float = 22
    min_seeds: int = 3
    share: float = 0.4
    min_words: int = 6
    enough_words: int = 13

    def needed_score(self, item_length: int) -> float:
        return MATCH * min(
            item_length,
            max(self.min_words, min(self.enough_words, self.share * item_length)),
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best alignment for each document and benchmark item pair that meets the leak threshold.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The result has the document's row ``key``,
    ``item_id``, ``score``, ``similarity`` (1 for a complete exact copy) and the passage's ``start`` and ``end``
    offsets in code points. Ties go to the earliest alignment. Documents and items shorter than a seed, including
    null and empty ones, never match. Duplicate rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), whole_text()).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(
        partial(_tokenize_items, n=matching.seed_words),
        "item long, item_id long, words array<long>, ngrams array<long>",
    )
    items = materialize(items, "benchmark-items")
    seeds = materialize(
        _select_rare_seeds(items, docs.select(whole_text()), matching),
        "benchmark-seeds",
    )
    # An alignment with a positive score spans less than three times the item's length in words.
    reach = 3 * (items.agg(F.max(F.size("words"))).first()[0] or 0)
    passages = docs.select(row_key(), whole_text()).mapInArrow(
        partial(
            _extract_candidate_passages,
            screen=_build_bloom_filter(seeds.select("seed")),
            n=matching.seed_words,
            reach=reach,
        ),
        f"{ROW_KEY_SCHEMA}, offset long, text string, seeds array<long>",
    )
    passages = materialize(passages, "seeded-passages")
    hits = passages.select(
        "key", "offset", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs = hits.join(seeds, "seed").select("key", "offset", "item").distinct()
    pairs = lookup_join(passages.drop("seeds"), pairs, ["key", "offset"], "inner").join(
        items.drop("ngrams"), "item"
    )
    alignments = pairs.mapInArrow(
        partial(_align_passages, matching=matching),
        f"{ROW_KEY_SCHEMA}, item_id long, score long, similarity double, start long, end long",
    )
    sort_key = F.struct("score", "similarity", -F.col("start"), -F.col("end"))
    best = F.max_by(F.struct("score", "similarity", "start", "end"), sort_key)
    return (
        alignments.groupBy("key", "item_id")
        .agg(best.alias("best"))
        .select("key", "item_id", "best.*")
    )


def judge(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, maximum ``similarity`` and ``leaks`` sorted by item.

    Each row is evaluated on its own text, even if its id is null or duplicated. An empty benchmark flags no rows.
    """
    leak = F.struct("item_id", "score", "similarity", "start", "end")
    leaks = (
        find_leaks(docs, benchmark, matching)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )
    return lookup_join(docs.select(row_key()), leaks, ["key"]).select(
        "key.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``judge`` would flag as contaminated, preserving all columns."""
    leaked_keys = materialize(
        find_leaks(docs, benchmark, matching).select("key").distinct(), "leaked"
    )
    return (
        docs.select(row_key(), row_struct())
        .join(leaked_keys, "key", "left_anti")
        .select("row.*")
    )


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``item`` and ``seed`` for each rare n-gram.

    N-grams containing a word that is absent from the corpus are skipped, since they cannot match.
    """
    words = items.select("item", F.posexplode(F.arrays_zip("words", "ngrams")))
    words = words.select(
        "item",
        "pos",
        F.col("col.words").alias("word"),
        F.col("col.ngrams").alias("seed"),
    )
    counts = texts.mapInArrow(
        partial(_count_words, screen=_build_bloom_filter(words.select("word"))),
        "word long, count long",
    )
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total_words = (
        counts.filter(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 0
    )
    ngram_window = (
        Window.partitionBy("item")
        .orderBy("pos")
        .rowsBetween(0, matching.seed_words - 1)
    )
    surprisal = F.log2(F.lit(total_words + _UNSEEN_WORDS) / F.col("count"))
    scored = words.join(counts, "word", "left").select(
        "item",
        "seed",
        F.sum(surprisal).over(ngram_window).alias("bits"),
        F.count("count").over(ngram_window).alias("seen"),
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("bits"), "seed")
    )
    scored = scored.filter(F.col("seen") == matching.seed_words).withColumn(
        "rank", rank
    )
    is_seed = (F.col("bits") >= matching.rarity_bits) | (
        F.col("rank") <= matching.min_seeds
    )
    return scored.filter(is_seed).select("item", "seed").distinct()


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MB.

    A saturated filter passes more false positives to the exact join, but never drops a match.
    """
    num_bits = min(
        2 ** math.ceil(math.log2(128 * (hashes.count() + 1))), _MAX_BLOOM_BITS
    )
    slots = F.array(
        *(
            F.shiftrightunsigned(hashes.columns[0], shift).bitwiseAND(num_bits - 1)
            for shift in _BLOOM_SHIFTS
        )
    )
    bitmasks = hashes.select(F.explode(slots).alias("slot")).groupBy(
        F.shiftright("slot", 6)
    )
    bitmasks = bitmasks.agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))"))).toArrow()
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(hashes: np.ndarray, screen: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter ``screen``."""
    indices = np.arange(len(hashes))
    hashes = hashes.view(np.int64)
    for shift in _BLOOM_SHIFTS:
        slots = hashes >> shift & 64 * len(screen) - 1
        passed = np.flatnonzero(screen[slots >> 6] >> (slots & 63) & 1)
        indices, hashes = indices[passed], hashes[passed]
    return indices


def _tokenize_items(
    batches: Iterable[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        items = np.split(words.hashes(), words.first_words[1:-1])
        yield pa.record_batch(
            {
                "item": chunk["item"],
                "item_id": chunk["item_id"],
                "words": pa.array(
                    [item.view(np.int64) for item in items], pa.list_(pa.int64())
                ),
                "ngrams": pa.array(
                    [ngram_hashes(item, n).view(np.int64) for item in items],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _count_words(
    batches: Iterable[pa.RecordBatch], screen: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count the words that pass the Bloom filter. A row with a null ``word`` holds each chunk's total word count."""
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        hashes = words.vocabulary_hashes().view(np.int64)
        hits = _probe_bloom_filter(hashes, screen.value)
        counts = np.append(np.bincount(words.codes)[hits], len(words.codes))
        yield pa.record_batch(
            {
                "word": pa.array([*hashes[hits].tolist(), None], pa.int64()),
                "count": counts,
            }
        )


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch], screen: Broadcast, n: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text within ``reach`` words of each seed hit, merging nearby hits into one passage."""
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        ngrams = ngram_hashes(words.hashes(), n).view(np.int64)
        hits = _probe_bloom_filter(ngrams, screen.value)
        hits = hits[words.texts_of(hits) == words.texts_of(hits + n - 1)]
        if not hits.size:
            continue
        doc_indices = words.texts_of(hits)
        boundaries = _find_passage_boundaries(
            hits, words.first_words[doc_indices + 1], 2 * reach
        )
        doc_indices = doc_indices[boundaries[:-1]]
        starts = words.starts[
            np.maximum(hits[boundaries[:-1]] - reach, words.first_words[doc_indices])
        ]
        ends = words.ends[
            np.minimum(
                hits[boundaries[1:] - 1] + reach, words.first_words[doc_indices + 1] - 1
            )
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices),
                "offset": starts - words.text_starts[doc_indices],
                "text": [
                    words.text[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
                "seeds": pa.ListArray.from_arrays(boundaries, ngrams[hits]),
            }
        )


def _find_passage_boundaries(
    hits: np.ndarray, text_ends: np.ndarray, max_span: int
) -> np.ndarray:
    """Return offsets that split sorted hits into groups, each within one document and ``max_span`` words.

    A passage is aligned against every item that has a seed in it. Without the span limit, a document quoting an
    entire benchmark would become one passage, making the cost quadratic in the benchmark size.
    """
    next_boundary = np.searchsorted(hits, np.minimum(hits + max_span + 1, text_ends))
    boundaries = [0]
    while boundaries[-1] < len(hits):
        boundaries.append(next_boundary[boundaries[-1]])
    return np.array(boundaries)


def _align_passages(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words, leaks = Words.of(chunk["text"]), []
        passages = np.split(words.hashes().view(np.int64), words.first_words[1:-1])
        shifts = chunk["offset"].to_numpy() - words.text_starts[:-1]
        for row, (item, passage, first_word) in enumerate(
            zip(chunk["words"], passages, words.first_words)
        ):
            if alignment := align(
                item.values.to_numpy(), passage, matching.needed_score(len(item))
            ):
                score, start, end = alignment
                span = (
                    words.starts[first_word + start] + shifts[row],
                    words.ends[first_word + end - 1] + shifts[row],
                )
                leaks.append((row, score, score / (MATCH * len(item)), *span))
        if leaks:
            rows, *arrays = map(np.array, zip(*leaks))
            columns = dict(zip(("score", "similarity", "start", "end"), arrays))
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "item_id": chunk["item_id"].take(rows),
                    **columns,
                }
            )
