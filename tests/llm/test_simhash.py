import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from duebook.llm import pigeonhole, queries, simhash
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose, table


def reference_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, j in itertools.combinations(range(len(labels)), 2):
        if (
            labels[i] != labels[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_chain(count: int) -> list[str]:
    """Generate texts by successive single-word replacements, so distant texts are only connected transitively."""
    rng = random.Random(1)
    words = prose(1, 400).split()
    texts = []
    for step in range(count):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(1).random((3, 5, 40)).cumsum(axis=1))
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    assert np.allclose(
        min_costs,
        np.min(
            [
                sum(cost[i] for cost, i in zip(costs, allocation))
                for allocation in valid_allocations
            ],
            axis=0,
        ),
    )
    assert np.allclose(
        min_costs,
        sum(
            cost[threshold + 1, range(40)] for cost, threshold in zip(costs, thresholds)
        ),
    )


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(2).integers(0, 2, (2000, 64))
    correlated_bits = [3, 17, 29, 40, 63]
    bits[:, correlated_bits] = bits[:, [3]]
    groups = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits))
    assert sorted(itertools.chain(*groups)) == list(range(64))
    assert any(set(correlated_bits) <= set(group) for group in groups)


@pytest.mark.parametrize("distance, partitions", [(1, 3), (3, 3), (3, 2), (5, 3)])
def test_search_finds_all_pairs_within_hamming_distance_in_skewed_buckets(
    spark, distance, partitions
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    noisy_bits = [0, 5, 9, 21, 22, 30, 38, 44, 51, 57, 62, 63]
    values = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(6)))
        for _ in range(400)
    }
    values = (
        np.array([*values, *(rng.getrandbits(64) for _ in range(100))], np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = table(
        spark, {"fingerprint": pa.int64()}, [(value,) for value in values]
    )
    cells = list(
        itertools.chain(*pigeonhole.plan_search(fingerprints_df, distance).partitions)
    )
    plan = pigeonhole.SearchPlan(
        [cells[i::partitions] for i in range(partitions)], len(values), distance
    )
    rows = pigeonhole.find_lower_neighbours(
        fingerprints_df, plan, block_size=8
    ).collect()
    pairs = itertools.combinations(sorted(values), 2)
    expected = {
        (low, high)
        for low, high in pairs
        if ((low ^ high) % 2**64).bit_count() <= distance
    }
    assert {(low, row.fingerprint) for row in rows for low in row.near} == expected


def test_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "TWO\n words",
        *make_near_duplicate_chain(150),
        *[prose(5)] * 30,
        prose(6, 20_000),
    ]
    rows_by_id = collect_by_id(
        simhash.find_near_duplicate_groups(documents(spark, texts))
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    assert [
        rows_by_id[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert [
        rows_by_id[doc_id].component_id for doc_id in range(len(texts))
    ] == reference_components(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1).replace(" ", "  "),
        prose(1),
        prose(2),
        prose(3),
        prose(3),
    ]
    deduplicated_df = simhash.deduplicate_documents(
        documents(spark, texts, ids=[4, 4, 7, None, None, None, None])
    )
    expected = [(prose(1), 4), (prose(2), None), (prose(3), None)]
    assert sorted(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == sorted(expected)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    docs = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    fingerprints = [reference_fingerprint(text) for text in docs["text"]]
    component_ids = [docs["doc_id"][i] for i in reference_components(fingerprints)]
    expected = list(
        zip(docs["doc_id"], (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert sorted(queries.near_duplicates(spark, corpus_dir).collect()) == expected
