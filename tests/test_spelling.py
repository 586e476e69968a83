import random
from itertools import combinations

import pytest

from mentionmill.analytics.spelling import similar_names
from mentionmill.tables import ENTITY
from tests.brute_force import find_connected_components
from tests.support import make_df, rows, count_shuffled_rows, stages_run


def generate_same_type_pairs(entities, transform=str):
    records = sorted(
        (entity_id, transform(name.upper()), type_id)
        for entity_id, name, _, type_id in entities
        if None not in (name, type_id)
    )
    return (
        (a[0], b[0], a[1], b[1]) for a, b in combinations(records, 2) if a[2] == b[2]
    )


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_similar_pairs_recall(actual, entities):
    pairs = generate_same_type_pairs(
        entities, lambda name: {name[i : i + 3] for i in range(len(name) - 2)}
    )
    jaccard_scores = (
        (a, b, len(left & right) / len(left | right))
        for a, b, left, right in pairs
        if left & right
    )
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.6}
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    assert set(actual) <= expected


def test_similar_names_in_oversized_buckets(spark):
    rng = random.Random(2)
    entities = [
        (
            n,
            "Ministry of " + "".join(rng.choices("abcdef", k=rng.randrange(3, 9))),
            None,
            "ORG",
        )
        for n in range(300)
    ]
    assert_similar_pairs_recall(
        rows(similar_names(make_df(spark, ENTITY, entities), crowd=3)), entities
    )


def test_false_positive_candidate_pairs_are_not_shuffled(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    entities = [
        (n, "Ministry of " + "".join(rng.choices(letters, k=10)), None, "ORG")
        for n in range(2000)
    ]
    entities.append((-1, entities[0][1] + "s", None, "ORG"))
    with stages_run(spark) as stages:
        actual = rows(similar_names(make_df(spark, ENTITY, entities)))
    assert_similar_pairs_recall(actual, entities)
    assert count_shuffled_rows(stages) < 60 * len(entities)
