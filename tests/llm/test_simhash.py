import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from mentionmill.llm import hamming, queries, simhash
from tests import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import assert_same_rows, rows


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    nodes = {fp for _, fp in fingerprints}
    edges = [(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 2]
    components = brute_force.find_connected_components(nodes, edges)
    return [
        (
            doc_id,
            fp,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[fp] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_simhash_groups_match_brute_force_on_sample(spark, small_export):
    expected = [
        (i, f"{fp:016x}", component_id)
        for i, fp, component_id in reference_groups(read_documents(small_export))
    ]
    assert_same_rows(
        rows(queries.simhash_groups(spark, small_export).drop("component_size")),
        expected,
    )


def make_edge_case_corpus():
    near_duplicates = [
        (100 + n, f"{generate_text(1, 3000)} {generate_text(n, n % 7)}")
        for n in range(25)
    ]
    duplicate_id_docs = [
        (50, "twice the same row"),
        (50, "twice the same row"),
        (50, "one id, another text"),
    ]
    null_id_docs = [(None, "no id at all"), (None, "one")]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *near_duplicates,
        *duplicate_id_docs,
        *null_id_docs,
        (-(2**63), generate_text(2, 70_000)),
    ]


def test_groups_edge_case_rows_without_broadcasts(spark, without_broadcasts):
    actual = rows(
        simhash.near_duplicate_groups(
            make_documents_df(spark, make_edge_case_corpus())
        ),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert_same_rows(
        [(i, fp % 2**64, component_id) for i, fp, component_id in actual],
        reference_groups(make_edge_case_corpus()),
    )
    assert len({fp for _, fp, component_id in actual if component_id == 100}) > 1


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = [
        (3, "A b c"),
        *[(2, "a B c")] * 2,
        (None, "a b c"),
        (None, "x y"),
        (None, "X Y"),
        (7, None),
        (8, ""),
    ]
    docs_df = make_documents_df(spark, docs)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        rows(deduped_df.selectExpr("doc_id", "lower(text)")),
        [(2, "a b c"), (None, "x y"), (7, None)],
    )


@pytest.mark.parametrize(
    "distance, widths", [(0, None), (2, None), (2, (32, 32)), (5, (13, 21, 30))]
)
def test_hamming_pairs_are_exact_on_skewed_fingerprints(spark, distance, widths):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    skewed_centres = [centres[0]] * 1500 + centres * 10
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in skewed_centres
    }
    signed = sorted(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*signed, signed[0], None]})
    )
    expected = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(rows(hamming.find_hamming_pairs(fingerprints_df, distance, widths)))
        == expected
    )


def test_search_radii_minimise_cost_for_required_total():
    costs = list(np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2))
    radii, min_costs = hamming.allocate_search_radii(costs)
    for row, chosen in enumerate(radii):
        allocation_costs = {
            allocation: sum(
                cost[row, radius] for cost, radius in zip(costs, allocation)
            )
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        }
        assert (
            allocation_costs[tuple(chosen)]
            == pytest.approx(min(allocation_costs.values()))
            == min_costs[row]
        )


def test_fingerprint_skips_bit_partition_with_hot_key():
    skewed = hamming.BitPartition(
        tuple(range(32)), np.array([5], np.uint64), np.array([1e6]), 0.0
    )
    uniform = hamming.BitPartition(
        tuple(range(32, 64)), np.array([], np.uint64), np.array([]), 0.0
    )
    radii, _ = hamming.allocate_search_radii(
        [
            partition.costs(np.array([5], np.uint64), 3)
            for partition in (skewed, uniform)
        ]
    )
    assert radii.tolist() == [[0, 3]]


def test_bit_partitions_group_correlated_bits_and_widen_with_corpus_size(spark):
    even_mask = 0x5555555555555555
    odd_mask = -0x5555555555555556
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [0, even_mask, odd_mask, even_mask | odd_mask]})
    )
    groups = hamming.group_bits(hamming.bit_correlations(fingerprints_df, 4), [32, 32])
    assert sorted(groups) == [tuple(range(0, 64, 2)), tuple(range(1, 64, 2))]
    assert (
        len(hamming.choose_partition_widths(10**6, 2)) == 3
        and len(hamming.choose_partition_widths(10**10, 2)) == 2
    )
