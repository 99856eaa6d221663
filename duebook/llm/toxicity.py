"""Toxicity scoring of clauses matched by the abuse grammar, with insult terms and calibration learned from labels."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import Words, ngram_hashes, iter_text_chunks
from duebook.llm.calibration import (
    MAX_LABELLED,
    fit_logistic,
    labelled_texts,
    probability,
)
from duebook.llm.clause_grammar import (
    INSULT,
    QUOTE,
    SEED_WORDS,
    THREAT,
    build_abuse_grammar,
    score_clause,
    build_transition_table,
)
from duebook.llm.corpus import doc_id, whole_text
from duebook.operators.relational import sums
from duebook.workspace import materialize

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_EVIDENCE_NATS = 7
_MIN_WORD_PRECISION = 0.75
_MIN_STEM_PRECISION = 0.9
# The precision check ignores a few non-toxic occurrences, since precision is unreliable on small samples.
_TOLERATED_USES = 4
_CLAUSE_ENDS = ".!?;\n"
_CLAUSE_END = re.compile(f"[{_CLAUSE_ENDS}]")
_QUOTE_MARKS = '"“”„«»'
# A quotation may span clauses but must close on the same line, so an unmatched quote mark cannot mask abuse.
_QUOTATION = re.compile(f"[{_QUOTE_MARKS}][^{_QUOTE_MARKS}\n]*[{_QUOTE_MARKS}]")
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult terms (stems end in ``*``) and calibration weights. The defaults need no labelled data."""

    insults: tuple[str, ...] = ()
    weights: tuple[float, ...] = (-4.0, 0.0, 4.0, 0.5)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_insults: int = 5000,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic). To bound its size, the model keeps only the
    ``max_insults`` words and stems with the highest log-likelihood ratio.
    """
    labelled = labelled_texts(docs, labels, max_labelled)
    insults = _learn_insults(labelled, max_insults)
    weights = fit_logistic(
        _with_matched_clauses(labelled, insults), _features(), ToxicityModel.weights
    )
    return ToxicityModel(insults, tuple(weights))


def score(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and matched ``clauses`` with code-point spans and weights.

    Text with no matching clause, including null or empty text, gets the model's base rate. Rows are scored
    independently, regardless of their ids and without a shuffle.
    """
    matched = _with_matched_clauses(docs.select(doc_id(), whole_text()), model.insults)
    return matched.select(
        "doc_id", probability(_features(), model.weights).alias("score"), "clauses"
    )


def _features() -> list[Column]:
    weight = F.aggregate("clauses.weight", F.lit(0.0), lambda acc, x: acc + x)
    return [
        F.signum(weight),
        F.log1p(weight),
        F.log1p(100 * weight / F.greatest("n_words", F.lit(1))),
    ]


def _learn_insults(labelled: DataFrame, max_insults: int) -> tuple[str, ...]:
    """Select the words and stems that are strongly associated with toxic text, using a likelihood-ratio test.

    Toxic occurrences are deduplicated by context (previous and next word), so duplicate texts do not inflate counts.
    """
    by_word = labelled.mapInArrow(
        _count_word_uses, "word string, context long, clean long"
    ).groupBy("word")
    word_counts = materialize(
        by_word.agg(F.count_distinct("context").alias("toxic"), *sums("clean")),
        "word-uses",
    )
    total_toxic, total_clean = word_counts.agg(*sums("toxic", "clean")).first()
    if not total_toxic or not total_clean:
        return ()
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    stems = (
        F.when(F.length(word) >= size, F.concat(word.substr(1, size), F.lit("*")))
        for size in _STEM_LENGTHS
    )
    entries = word_counts.withColumn(
        "entry", F.explode(F.array_compact(F.array(word, *stems)))
    ).groupBy("entry")
    # Exclude a stem's most frequent word from its toxic count, since that word can be a separate entry.
    is_stem = F.col("entry").endswith("*")
    entries = entries.agg(
        (F.sum(toxic) - F.when(is_stem, F.max(toxic)).otherwise(0)).alias("toxic"),
        *sums("clean"),
    )
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = sum(
        F.when(count > 0, count * F.log(count / (pooled_rate * total))).otherwise(0)
        for count, total in ((toxic, total_toxic), (clean, total_clean))
    )
    min_precision = F.when(is_stem, _MIN_STEM_PRECISION).otherwise(_MIN_WORD_PRECISION)
    meets_precision = (toxic >= min_precision * (toxic + clean - _TOLERATED_USES)) & (
        2 * toxic > clean
    )
    is_insult = (
        meets_precision
        & (toxic > pooled_rate * total_toxic)
        & (llr >= _MIN_EVIDENCE_NATS)
    )
    return tuple(
        row.entry
        for row in entries.filter(is_insult)
        .orderBy(llr.desc(), "entry")
        .take(max_insults)
    )


def _count_word_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        vocabulary = pa.array(words.vocabulary, pa.string())
        is_toxic = np.repeat(chunk["label"].to_numpy() == 1, np.diff(words.first_words))
        contexts = ngram_hashes(np.pad(words.hashes(), 1), 3).view(np.int64)
        # Reset the context of each text's first and last word so it does not depend on adjacent texts.
        boundaries = np.append(words.first_words, words.first_words - 1)
        contexts[boundaries[(boundaries >= 0) & (boundaries < len(contexts))]] = 0
        zeros = np.zeros(is_toxic.sum(), np.int64)
        toxic_words = vocabulary.take(words.codes[is_toxic])
        yield pa.record_batch(
            {"word": toxic_words, "context": contexts[is_toxic], "clean": zeros}
        )
        counts = np.bincount(words.codes[~is_toxic], minlength=len(vocabulary))
        yield pa.record_batch(
            {
                "word": vocabulary,
                "context": pa.nulls(len(counts), pa.int64()),
                "clean": counts,
            }
        )


def _with_matched_clauses(texts: DataFrame, insults: tuple[str, ...]) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and ``clauses``."""
    lexicon = {kind: words.split() for kind, words in SEED_WORDS.items()}
    lexicon[INSULT] += insults
    match_schema = (
        "n_words long, clauses array<struct<start: long, end: long, weight: double>>"
    )
    match_fn = partial(
        _match_chunks,
        lexicon=lexicon,
        table=build_transition_table(build_abuse_grammar()),
    )
    return texts.mapInArrow(
        match_fn, f"{texts.drop('text').schema.toNullable().toDDL()}, {match_schema}"
    )


def _match_chunks(
    batches: Iterable[pa.RecordBatch], lexicon: dict, table: list
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        clauses = [[] for _ in range(chunk.num_rows)]
        for row, start, end, weight in _score_clauses(
            words, _classify_words(words.vocabulary, lexicon)[words.codes], table
        ):
            clauses[row].append(
                (start - words.text_starts[row], end - words.text_starts[row], weight)
            )
        with_counts = chunk.drop_columns("text").append_column(
            "n_words", pa.array(np.diff(words.first_words))
        )
        yield with_counts.append_column("clauses", pa.array(clauses, _CLAUSES_TYPE))


def _classify_words(vocabulary: list[str], lexicon: dict) -> np.ndarray:
    words = pa.array(vocabulary, pa.string())
    kinds = np.zeros(len(vocabulary), np.int8)
    for kind, entries in lexicon.items():
        stems = [entry[:-1] for entry in entries if entry.endswith("*")]
        is_match = pc.is_in(words, pa.array(entries))
        for size in set(map(len, stems)):
            prefixes = pa.array([stem for stem in stems if len(stem) == size])
            is_match = pc.or_(
                is_match, pc.is_in(pc.utf8_slice_codeunits(words, 0, size), prefixes)
            )
        kinds[is_match.to_numpy(zero_copy_only=False)] = kind
    return kinds


def _score_clauses(
    words: Words, kinds: np.ndarray, table: list
) -> Iterator[tuple[int, int, int, float]]:
    """Yield the text index, start, end and weight of each matched clause.

    Clauses without an insult or a threat are skipped because their weight is always zero.
    """
    triggers, end = np.flatnonzero((kinds == INSULT) | (kinds == THREAT)), 0
    quotes = [
        pos
        for quotation in _QUOTATION.finditer(words.text)
        for pos in (quotation.start(), quotation.end() - 1)
    ]
    for row, trigger_pos in zip(
        words.texts_of(triggers).tolist(), words.starts[triggers].tolist()
    ):
        if trigger_pos < end:
            continue
        start = (
            max(
                words.text.rfind(delimiter, end, trigger_pos)
                for delimiter in _CLAUSE_ENDS
            )
            + 1
        )
        end = _CLAUSE_END.search(words.text, trigger_pos).start()
        clause_slice = slice(*np.searchsorted(words.starts, [start, end]))
        symbols = list(
            zip(words.starts[clause_slice].tolist(), kinds[clause_slice].tolist())
        )
        open_quote_index = bisect_left(quotes, start) // 2 * 2
        symbols += [
            (pos, QUOTE) for pos in quotes[open_quote_index : bisect_left(quotes, end)]
        ]
        if weight := score_clause(table, (kind for _, kind in sorted(symbols))):
            yield row, start, end, weight
