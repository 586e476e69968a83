import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, count

import pytest
from pyspark.sql import functions as F
from mentionmill.analytics.centrality import pagerank
from mentionmill.analytics.co_occurrence import repeated_pairs
from mentionmill.analytics.communities import find_communities
from mentionmill.sources.export import Export
from mentionmill.tables import LINKS
from tests.brute_force import find_connected_components
from tests.support import assert_same_rows, make_df, read_export, rows


def group_entities_by_news(links):
    entities_by_news = defaultdict(set)
    for news_id, entity_id, *_ in links:
        entities_by_news[news_id].add(entity_id)
    return entities_by_news


def count_entity_pairs(links):
    return Counter(
        pair
        for entities in group_entities_by_news(links).values()
        for pair in combinations(sorted(entities), 2)
    )


def compute_reference_pagerank(links):
    adjacency = defaultdict(dict)
    for (a, b), weight in count_entity_pairs(links).items():
        adjacency[a][b] = adjacency[b][a] = weight
    weighted_degrees = {
        node: sum(weights.values()) for node, weights in adjacency.items()
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        scores = {
            node: 0.15 / len(scores)
            + 0.85
            * sum(
                scores[neighbour] * weight / weighted_degrees[neighbour]
                for neighbour, weight in weights.items()
            )
            for node, weights in adjacency.items()
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]


def compute_reference_stories(news, links, max_frequency_pct=1):
    frequency = Counter(link[1] for link in links)
    entities = group_entities_by_news(
        link
        for link in links
        if frequency[link[1]] * 100 <= len(news) * max_frequency_pct
    )
    dates = {row[0]: row[1] for row in news}
    sources = {row[0]: row[3] for row in news}
    edges = (
        (a, b)
        for a, b in combinations(
            [news_id for news_id in dates if len(entities[news_id]) >= 2], 2
        )
        if abs((dates[a] - dates[b]).days) <= 1
        and len(entities[a] & entities[b]) >= max(2, len(entities[a] | entities[b]) / 2)
    )
    return [
        (
            news_id,
            min(story),
            len(story),
            len({sources[n] for n in story}),
            min(dates[n] for n in story),
        )
        for news_id, story in find_connected_components(dates, edges).items()
    ]


@pytest.fixture(scope="module")
def digest_links():
    """Return links for regular news mixed with overlapping digests of varying size, some duplicated."""
    rng = random.Random(5)
    sizes = (
        [150, 120, 120]
        + [rng.randrange(7, 12) for _ in range(70)]
        + [rng.randrange(1, 5) for _ in range(150)]
    )
    entity_sets = [rng.sample(range(400), size) for size in sizes]
    entity_sets += entity_sets[2:40:3] * 2
    return [
        (news_id, entity_id)
        for news_id, entities in enumerate(entity_sets)
        for entity_id in entities
    ]


def test_repeated_pairs_are_exact_with_digests(spark, digest_links):
    expected = [
        (*pair, weight)
        for pair, weight in count_entity_pairs(digest_links).items()
        if weight >= 2
    ]
    assert_same_rows(
        rows(repeated_pairs(make_df(spark, LINKS, digest_links), digest_size=6)),
        expected,
    )


def test_pagerank_is_exact_with_digests(spark, digest_links):
    assert_same_rows(
        rows(pagerank(make_df(spark, LINKS, digest_links), hub_size=6)),
        compute_reference_pagerank(digest_links),
    )


def test_large_digest_avoids_pair_explosion(spark):
    entities_df = spark.range(100_000).withColumnRenamed("id", "entity_id")
    links_df = entities_df.withColumn(
        "news_id", F.explode(F.array(F.lit(-1), F.floor(F.col("entity_id") / 2)))
    )
    assert (
        repeated_pairs(links_df).filter("shared_news = 2 AND b = a + 1").count()
        == 50_000
    )
    assert rows(pagerank(links_df, steps=1).select("neighbour_count").distinct()) == [
        (99_999,)
    ]


def test_overlapping_digests_avoid_pair_explosion(spark):
    ring_entity_expr = "(id DIV 1500 * 750 + id % 1500) % 150000 AS entity_id"
    links_df = spark.range(200 * 1500).selectExpr(
        "id DIV 1500 AS news_id", ring_entity_expr
    )
    result_df = (
        pagerank(links_df, steps=2)
        .selectExpr("neighbour_count", "round(score * 150000, 9)")
        .distinct()
    )
    assert rows(result_df) == [(2249, 1.0)]


def test_duplicate_digests_are_expanded_to_pairs_once(spark):
    links_df = spark.range(4000 * 1000).selectExpr(
        "id DIV 1000 AS news_id", "id % 1000 AS entity_id"
    )
    assert rows(repeated_pairs(links_df).groupBy("shared_news").count()) == [
        (4000, 1000 * 999 // 2)
    ]


def test_reported_modularity_matches_community_assignments(spark, medium_export):
    result = find_communities(Export(spark, medium_export).read(LINKS))
    edges = {
        pair: weight
        for pair, weight in count_entity_pairs(
            read_export(medium_export)["news_x_entity"]
        ).items()
        if weight >= 2
    }
    community = dict(rows(result.members, "entity_id", "community_id"))
    degrees = Counter()
    volumes = Counter()
    members = defaultdict(set)
    for pair, weight in edges.items():
        for node in pair:
            degrees[node] += weight
            volumes[community[node]] += weight
            members[community[node]].add(node)
    intra_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    modularity = 2 * intra_weight / degrees.total() - sum(
        (volume / degrees.total()) ** 2 for volume in volumes.values()
    )

    assert result.modularity == pytest.approx(modularity) and modularity >= 0.35
    expected = [
        (node, degrees[node], min(group), len(group))
        for group in members.values()
        for node in group
    ]
    assert_same_rows(rows(result.members), expected)


def test_communities_are_deterministic_and_do_not_merge_disconnected_entities(spark):
    links_df = make_df(
        spark,
        LINKS,
        [
            (clique * 10 + n, clique * 10 + e)
            for clique in range(6)
            for n in range(2)
            for e in range(4)
        ],
    )
    first, second = (
        rows(find_communities(links_df.repartition(partitions)).members)
        for partitions in (1, 3)
    )
    assert_same_rows(first, second)
    assert all(
        entity_id // 10 == community_id // 10 for entity_id, _, community_id, _ in first
    )
