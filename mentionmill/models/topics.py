"""Unsupervised topic model that treats news as a mixture of distributions over entities.

The model is a table with one row per entity. It is fitted by distributed expectation-maximisation (EM)
and never collected on a single node, so it can be as large as the entity table.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from mentionmill.analytics.propagation import news_sums, sharded
from mentionmill.operators.conform import LINK_KEY
from mentionmill.operators.partitioning import (
    broadcast_or_salted_join,
    estimate_partition_count,
)
from mentionmill.sources.scratch import IterationCheckpointer, materialize

log = logging.getLogger(__name__)

# Training stops once the relative change in log-likelihood falls below this threshold.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100
SMOOTHING_ALPHA = 0.1
SEEDS_PER_TOPIC = 8
TOP_ENTITIES = 20
# A news digest has no single topic. All of its entities are scored, but its training weight is capped
# at that of a news item with this many entities.
FULL_WEIGHT_ENTITIES = 16
# Weights are stored as scaled integers so their sum does not depend on the order of a news item's links.
WEIGHT_SCALE = 1000


def _initialize_counts(links: DataFrame, topics: range) -> DataFrame:
    """Seed topics round-robin with the most linked entities; assign the rest by hash with a small weight."""
    counts = materialize(links.groupBy("entity_id").count())
    seed_entities = counts.orderBy(F.desc("count"), "entity_id").take(
        SEEDS_PER_TOPIC * len(topics)
    )
    seed_rank = F.array_position(
        F.lit(np.array([row.entity_id for row in seed_entities], np.int64)),
        F.col("entity_id"),
    )
    assignments = counts.withColumn("place", seed_rank).selectExpr(
        "entity_id",
        f"pmod(if(place > 0, place - 1, xxhash64(entity_id)), {len(topics)}) AS home",
        f"{SMOOTHING_ALPHA} * if(place > 0, count, log1p(count) / 20) AS pull",
    )
    return assignments.select(
        "entity_id",
        *_build_topic_columns("if(home = {t}, double(pull), 0) AS links_{t}", topics),
    )


def _build_topic_columns(
    template: str, topics: range, sizes: list[float] | None = None
) -> list[Column]:
    """Build one column per topic from a SQL template, substituting the topic ``{t}`` and its optional ``{size}``."""
    return [
        F.expr(template.format(t=topic, size=f"{sizes[topic]!r}D" if sizes else None))
        for topic in topics
    ]


def _compute_responsibilities(weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the weighted topic responsibilities of each link (E-step), one row per topic.

    An extra final row holds each news item's weighted log-likelihood at the index of its first link.
    """
    scores = news_sums(weights, sizes)
    sample_weights = np.minimum(1, FULL_WEIGHT_ENTITIES / sizes)
    max_scores = scores.max(axis=0)
    exp_scores = np.exp(scores - max_scores)
    normalizer = exp_scores.sum(axis=0)
    log_likelihoods = np.zeros(weights.shape[1])
    log_likelihoods[np.cumsum(sizes) - sizes] = sample_weights * (
        max_scores + np.log(normalizer)
    )
    return np.vstack(
        [
            (sample_weights * exp_scores / normalizer).repeat(sizes, axis=1),
            log_likelihoods,
        ]
    )


def train(
    links: DataFrame,
    topic_count: int,
    model_dir: str,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Fit the topic model and save its weights and top entities per topic to a new directory.

    Iterates until the log-likelihood converges within ``tolerance``. Logs a warning if ``max_iterations`` is hit first.
    """
    links = links.select(*LINK_KEY)
    topics = range(topic_count)
    # counts holds each entity's expected number of links per topic.
    counts = _initialize_counts(links, topics)
    sizes = [1.0] * topic_count
    log_likelihood = math.inf
    weight_template = f"ln((links_{{t}} + {SMOOTHING_ALPHA}) / {{size}})"
    sum_columns = [*(f"links_{topic}" for topic in topics), "fit"]
    checkpointer = IterationCheckpointer()
    metrics = (
        F.array(
            *_build_topic_columns(
                f"ifnull(sum(links_{{t}} + {SMOOTHING_ALPHA}), 1)", topics
            )
        ).alias("sizes"),
        F.expr("ifnull(sum(fit), 0) AS likelihood"),
    )
    with sharded(links.dropna()) as graph:
        for _ in range(max_iterations):
            weights = counts.select(
                "entity_id",
                *_build_topic_columns(
                    weight_template + " AS weight_{t}", topics, sizes
                ),
            )
            updated_counts, observation = (
                graph.propagate(
                    weights.dropna(subset="entity_id"),
                    _compute_responsibilities,
                    sum_columns,
                ),
                Observation(),
            )
            counts, prev_log_likelihood = (
                checkpointer.advance(
                    updated_counts.observe(observation, *metrics).drop("fit")
                ),
                log_likelihood,
            )
            sizes, log_likelihood = (
                observation.get["sizes"],
                observation.get["likelihood"],
            )
            if math.isclose(log_likelihood, prev_log_likelihood, rel_tol=tolerance):
                break
        else:
            log.warning(
                "The topics had not settled after %d iterations", max_iterations
            )

    quantized_weights = _build_topic_columns(
        f"int(rint({weight_template} * {WEIGHT_SCALE})) AS weight_{{t}}", topics, sizes
    )
    counts.select("entity_id", *quantized_weights).write.parquet(f"{model_dir}/weights")
    links_by_topic = F.posexplode(
        F.array(*_build_topic_columns("links_{t}", topics))
    ).alias("topic", "links")
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("links"), "entity_id")
    )
    ranked = counts.select("entity_id", links_by_topic).withColumn("rank", rank)
    ranked.filter(F.col("rank") <= TOP_ENTITIES).write.parquet(
        f"{model_dir}/leading_entities"
    )


def assign_topics(links: DataFrame, model_dir: str) -> DataFrame:
    """Assign each news item its most likely topic using the saved model. Unseen entities do not affect the scores."""
    weights = links.sparkSession.read.parquet(f"{model_dir}/weights")
    scores = F.array(
        *(F.coalesce(F.sum(column), F.lit(0)) for column in weights.columns[1:])
    )
    scored = (
        broadcast_or_salted_join(links, weights, "entity_id", "left")
        .repartition(estimate_partition_count(links), "news_id")
        .groupBy("news_id")
        .agg(F.count("*").alias("entity_count"), scores.alias("scores"))
    )
    topic = (F.array_position("scores", F.array_max("scores")) - 1).cast("int")
    return scored.select("news_id", "entity_count", topic.alias("topic"))
