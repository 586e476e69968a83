"""Iterative message passing between entities and news items without reshuffling the links.

Links are partitioned once into shards by news id, and entities into the same number of groups. In each iteration,
every group sends every shard one array of values for its entities in that shard, and receives one array of sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from mentionmill.sources.scratch import settled

# Target number of links a task holds in memory; about 200 MB including working arrays.
LINKS_PER_SHARD = 2_000_000
# Smaller shards do not justify the overhead of a separate task.
MIN_LINKS_PER_SHARD = 50_000
NEWS_BATCH_SIZE = 8192

# Takes the entity values for a batch of news items (columns x links, ordered by news item) and each item's link
# count. Returns each link's contribution to its entity's sums (sums x links).
NewsStep = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PACKED_SCHEMA = "shard int, group int, entities binary, sizes binary, members binary"
_MESSAGE_SCHEMA = "shard int, group int, numbers binary"
_ROUTING_FIELDS = dict(shard=pa.int32(), group=pa.int32())
_PACKED_ARROW_SCHEMA = pa.schema(
    dict(_ROUTING_FIELDS, entities=pa.binary(), sizes=pa.binary(), members=pa.binary())
)
_MESSAGE_ARROW_SCHEMA = pa.schema(dict(_ROUTING_FIELDS, numbers=pa.binary()))


def news_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the input values of a ``NewsStep`` per news item, returning a (columns x news items) array."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=1)


def _hash_partition_id(column: str, count: int) -> Column:
    return F.pmod(F.hash(F.col(column).cast("bigint")), F.lit(count))


def _deserialize_arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def _build_messages(routing_keys: pa.Table, matrices: Sequence[np.ndarray]) -> pa.Table:
    return pa.table(
        [
            routing_keys["shard"],
            routing_keys["group"],
            [matrix.tobytes() for matrix in matrices],
        ],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def _pack_shard(links: pa.Table) -> pa.Table:
    """Serialize a shard as one row of entity ids per group, plus one row encoding its news items as entity indices."""
    entity_ids, member_indices = np.unique(
        links["entity_id"].to_numpy(), return_inverse=True
    )
    groups = np.empty(len(entity_ids), np.int32)
    news_ids = links["news_id"].to_numpy()
    shard_id = links["shard"][0].as_py()
    groups[member_indices] = links["group"].to_numpy()
    group_order = np.argsort(groups, kind="stable")
    member_indices = np.argsort(group_order).astype(np.int32)[
        member_indices[np.argsort(news_ids)]
    ]
    sizes = np.unique(news_ids, return_counts=True)[1].astype(np.int32)
    unique_groups, offsets = np.unique(groups[group_order], return_index=True)
    routes = zip(unique_groups.tolist(), np.split(entity_ids[group_order], offsets[1:]))
    route_rows = [
        dict(shard=shard_id, group=group, entities=ids.tobytes())
        for group, ids in routes
    ]
    return pa.Table.from_pylist(
        [
            *route_rows,
            dict(
                shard=shard_id, sizes=sizes.tobytes(), members=member_indices.tobytes()
            ),
        ],
        _PACKED_ARROW_SCHEMA,
    )


def _scatter_values(routes: pa.Table, values: pa.Table) -> pa.Table:
    entity_ids, *columns = (
        column.to_numpy()
        for column in values.drop_columns("group").sort_by("entity_id").columns
    )
    matrix = np.stack(columns)
    ids_by_shard = _deserialize_arrays(routes["entities"], np.int64)
    return _build_messages(
        routes,
        [matrix.take(entity_ids.searchsorted(ids), axis=1) for ids in ids_by_shard],
    )


def _process_shard(
    shard: pa.Table,
    messages: pa.Table,
    step_fn: NewsStep,
    num_inputs: int,
    num_outputs: int,
) -> pa.Table:
    [sizes], [member_indices] = (
        _deserialize_arrays(shard[column], np.int32) for column in ("sizes", "members")
    )
    group_order = np.argsort(messages["group"].to_numpy())
    payloads = _deserialize_arrays(messages["numbers"], np.float64)
    chunks = [payloads[index].reshape(num_inputs, -1) for index in group_order]
    values, offset = np.concatenate(chunks, axis=1), 0
    sums = np.zeros((num_outputs, values.shape[1]))
    for batch_news_sizes in np.split(
        sizes, range(NEWS_BATCH_SIZE, len(sizes), NEWS_BATCH_SIZE)
    ):
        indices = member_indices[offset : offset + batch_news_sizes.sum()].astype(
            np.intp
        )
        for totals, contributions in zip(
            sums, step_fn(values.take(indices, axis=1), batch_news_sizes), strict=True
        ):
            np.add.at(totals, indices, contributions)
        offset += len(indices)
    split_indices = np.cumsum([chunk.shape[1] for chunk in chunks])[:-1]
    return _build_messages(
        messages.select(list(_ROUTING_FIELDS)).take(group_order),
        np.split(sums, split_indices, axis=1),
    )


def _gather_sums(
    routes: pa.Table, messages: pa.Table, names: Sequence[str]
) -> pa.Table:
    routed_ids = np.concatenate(
        _deserialize_arrays(routes.sort_by("shard")["entities"], np.int64)
    )
    entity_ids, indices = np.unique(routed_ids, return_inverse=True)
    shard_order = np.argsort(messages["shard"].to_numpy())
    payloads = _deserialize_arrays(messages["numbers"], np.float64)
    columns = zip(*(payloads[index].reshape(len(names), -1) for index in shard_order))
    return pa.table(
        [
            entity_ids,
            *(np.bincount(indices, np.concatenate(chunks)) for chunks in columns),
        ],
        ["entity_id", *names],
    )


@dataclass(frozen=True)
class ShardedLinks:
    """Links partitioned into ``count`` shards, with a routing table (``routes``) of entities per shard and group."""

    shards: DataFrame
    routes: DataFrame
    count: int

    def _by(self, df: DataFrame, partition_key: str) -> GroupedData:
        return df.repartitionById(self.count, partition_key).groupBy(partition_key)

    def propagate(
        self, values: DataFrame, step_fn: NewsStep, names: Sequence[str]
    ) -> DataFrame:
        """Sum the per-link outputs of ``step_fn`` for each linked entity, into the columns given by ``names``.

        ``values`` must have one row per linked entity: its ``entity_id``, followed by columns of doubles.
        """
        num_inputs = len(values.columns) - 1
        schema = ", ".join(["entity_id bigint", *(f"{name} double" for name in names)])
        grouped_values = self._by(
            values.withColumn("group", _hash_partition_id("entity_id", self.count)),
            "group",
        )
        scattered_values = (
            self.routes.groupBy("group")
            .cogroup(grouped_values)
            .applyInArrow(_scatter_values, _MESSAGE_SCHEMA)
        )
        cogrouped_shards = self.shards.groupBy("shard").cogroup(
            self._by(scattered_values, "shard")
        )
        partial_sums = cogrouped_shards.applyInArrow(
            lambda shard, messages: _process_shard(
                shard, messages, step_fn, num_inputs, len(names)
            ),
            _MESSAGE_SCHEMA,
        )
        # Re-alias the columns so that Spark can disambiguate this use of the routes from the one above.
        cogrouped_sums = (
            self.routes.toDF(*self.routes.columns)
            .groupBy("group")
            .cogroup(self._by(partial_sums, "group"))
        )
        return cogrouped_sums.applyInArrow(
            lambda routes, messages: _gather_sums(routes, messages, names), schema
        )


@contextmanager
def sharded(
    links: DataFrame, shard_links: int = LINKS_PER_SHARD
) -> Iterator[ShardedLinks]:
    """Shard and cache (news_id, entity_id) rows for the duration of the context. The rows must not contain nulls."""
    link_count = links.count()
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(link_count / shard_links),
        min(parallelism, link_count // MIN_LINKS_PER_SHARD),
        1,
    )
    packed = settled(
        links.selectExpr("bigint(news_id) AS news_id", "bigint(entity_id) AS entity_id")
        .withColumns(
            {
                "shard": _hash_partition_id("news_id", num_shards),
                "group": _hash_partition_id("entity_id", num_shards),
            }
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_pack_shard, _PACKED_SCHEMA)
    )
    shards = (
        packed.filter("group IS NULL")
        .select("shard", "sizes", "members")
        .repartitionById(num_shards, "shard")
    )
    routes = (
        packed.filter("group IS NOT NULL")
        .select("shard", "group", "entities")
        .repartitionById(num_shards, "group")
    )
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        for df in (shards, routes):
            df.persist().count()
        yield ShardedLinks(shards, routes, num_shards)
    finally:
        shards.unpersist()
        routes.unpersist()
