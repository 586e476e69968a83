import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from mentionmill.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import assert_same_rows, rows


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped_weights.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source, w in uncapped_weights.items()
            if scale * w > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: float(scale * weight)
                for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def assert_meets_targets(actual, docs):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in docs:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, len(split_words(text))) for doc_id, text, *_ in docs],
    )
    for _, size, source_size, target, n_words, source in actual:
        assert (
            source_size == sizes[source]
            and target == pytest.approx(targets[source])
            and 0 <= n_words <= 3 * size
        )
        sampled_words[source] += n_words
    assert sampled_words == pytest.approx(targets, rel=0.01, abs=1)


def make_skewed_corpus():
    rng = random.Random(7)
    sources = ["hot"] * 12 + ["B", "a", "é", "😀", "\uffff", None]
    docs = [
        (n, generate_text(n, rng.randint(1, 300)), None, rng.choice(sources))
        for n in range(400)
    ]
    edge_cases = [(None, text, None, "Odd") for text in EDGE_CASE_TEXTS]
    return [
        *docs,
        *docs[:3],
        *edge_cases,
        (900, generate_text(1, 100_000), None, "long"),
        (901, None, None, "wordless"),
    ]


def build_mix_plan(spark, docs, partitions=3, **kwargs):
    docs_df = make_documents_df(spark, docs, partitions)
    return mixing.plan_mix(
        docs_df, mixing.cyclic_weights(docs_df, queries.SOURCE_WEIGHTS), **kwargs
    )


def test_source_mix_meets_targets_without_python_udfs(spark, small_export, capsys):
    result_df = queries.source_mix(spark, small_export)
    assert_meets_targets(rows(result_df), read_documents(small_export))
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_skewed_corpus_meets_targets_regardless_of_partitioning(
    spark, without_broadcasts
):
    columns = (
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "document.source",
    )
    actual = rows(build_mix_plan(spark, make_skewed_corpus()), *columns)
    assert_meets_targets(actual, make_skewed_corpus())
    assert_same_rows(
        rows(build_mix_plan(spark, make_skewed_corpus()[::-1], partitions=1), *columns),
        actual,
    )


def test_mix_matches_planned_word_counts_and_depends_on_seed(spark):
    plan_df, other_seed_df = (
        build_mix_plan(spark, make_skewed_corpus()[:400], seed=seed) for seed in (1, 2)
    )
    planned_counts = dict(rows(plan_df, "document.doc_id", "taken"))
    mix_df = mixing.apply_mix(plan_df)
    actual_counts = Counter()
    texts = {doc_id: text for doc_id, text, *_ in make_skewed_corpus()}
    for doc_id, text, n_chars in rows(mix_df, "doc_id", "text", "n_chars"):
        assert text in texts[doc_id] and n_chars == len(text)
        actual_counts[doc_id] += len(split_words(text))
    assert (
        actual_counts
        == Counter(planned_counts)
        != Counter(dict(rows(other_seed_df, "document.doc_id", "taken")))
    )
    assert mix_df.dtypes == make_documents_df(spark, []).dtypes


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs_df = make_documents_df(
        spark, [(n, "one two three", None, source) for n, source in enumerate("abcde")]
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("a", 0), ("b", None), ("c", -1), ("z", 9)],
        "source string, weight int",
    )
    assert dict(
        rows(mixing.plan_mix(docs_df, weights_df), "document.source", "taken")
    ) == dict(a=9, b=0, c=0, d=0, e=0)


def test_sainte_lague_assigns_seats_to_highest_quotients(spark):
    rng, parties, expected = random.Random(8), [], []
    for district in range(150):
        n_seats = rng.choice([0, 1, 2, 7, 100, 1000])
        votes = [
            rng.choice([0, 3, 3, 9, rng.randint(1, 10**6)])
            for _ in range(rng.randint(1, 9))
        ]
        quotients = sorted(
            (-v / (2 * seat + 1), name)
            for name, v in enumerate(votes)
            for seat in range(n_seats)
            if v
        )
        seats = Counter(name for _, name in quotients[:n_seats])
        parties += [
            (district, name, count, n_seats) for name, count in enumerate(votes)
        ]
        expected += [(district, name, seats[name]) for name in range(len(votes))]
    parties_df = spark.createDataFrame(
        parties, "district int, name int, votes bigint, size bigint"
    )
    result_df = mixing.apportion_sainte_lague(
        parties_df, "name", "votes", "size", within=["district"]
    )
    assert_same_rows(rows(result_df, "district", "name", "seats"), expected)
