"""Approximate aggregations over an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionmill.analytics import sketches
from mentionmill.sources.export import Export
from mentionmill.sources.scratch import new_scratch_path
from mentionmill.sources.store import Store, overwrite
from mentionmill.tables import LINKS, NEWS, STAGE


def approx_distinct_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct entity counts per source from persisted daily sketches."""
    export = Export(spark, sf_dir)
    store = Store(spark, new_scratch_path(spark, "sketches"))
    store.commit(
        overwrite(
            sketches.ENTITY_SKETCHES,
            sketches.entity_sketches(export.read(NEWS), export.read(LINKS)),
        )
    )
    return sketches.trailing_distinct_entities(store.read(sketches.ENTITY_SKETCHES))


def approx_frequent_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent staged names, as candidates for the exception list."""
    return sketches.frequent_names(Export(spark, sf_dir).read(STAGE))


def approx_load_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail latency from publication to staging for each source."""
    return sketches.load_delays(Export(spark, sf_dir).read(STAGE))
