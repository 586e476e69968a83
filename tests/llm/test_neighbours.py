import numpy as np
import pyarrow as pa
import pytest

from mentionmill.llm import neighbours, queries
from tests.llm.corpora import assert_matches_sql
from tests.support import rows

VECTOR_SCHEMA = pa.schema(
    dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32()), score=pa.string())
)


def make_vectors_df(spark, records):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(VECTOR_SCHEMA.names, row)) for row in records], VECTOR_SCHEMA
        )
    )


def reference_neighbours(query_vectors, corpus, k):
    for query_id, query in query_vectors:
        scored = [
            (
                -float(
                    np.cumsum(np.float32(query).astype(float) * np.float32(vector))[-1]
                ),
                vec_id,
            )
            for vec_id, vector in corpus
            if vec_id != query_id and len(vector) == len(query)
        ]
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scored)[:k], 1)
        )


def test_nearest_embeddings_has_full_recall_on_sample(spark, medium_export):
    result_df = queries.nearest_embeddings(spark, medium_export)
    assert_matches_sql(
        result_df, medium_export, "embeddings", queries.NEAREST_EMBEDDINGS_SQL
    )


@pytest.mark.parametrize("block_components", [200, neighbours.BLOCK_COMPONENTS])
def test_handles_ties_mixed_magnitudes_and_invalid_vectors(spark, block_components):
    rng = np.random.default_rng(0)
    random_vectors = (
        rng.normal(size=(300, 8)) * 10.0 ** rng.integers(-3, 2, size=(300, 1))
    ).tolist()
    valid_rows = list(
        enumerate(
            [
                *random_vectors,
                *[[30.0] * 8] * 150,
                [1.0, 2.0],
                [-1.0, 0.0],
                [1e-40] * 8,
                [-3e38] * 8,
            ],
            -7,
        )
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None, *[9.0] * 7],
        [float("nan"), *[9.0] * 7],
        [float("inf")] * 8,
    ]
    edge_cases = [*enumerate(invalid_vectors, 1000), (None, [99.0] * 8), valid_rows[0]]
    query_rows = valid_rows[::9] + valid_rows[-3:]
    input_dfs = make_vectors_df(spark, query_rows + edge_cases), make_vectors_df(
        spark, valid_rows + edge_cases
    )
    result_df = neighbours.nearest_neighbours(*input_dfs, 5, block_components)
    assert sorted(rows(result_df)) == sorted(
        reference_neighbours(query_rows, valid_rows, 5)
    )


def test_quantised_bounds_contain_exact_dot_product_and_are_tight():
    left, right = np.random.default_rng(2).normal(size=(2, 200, 64))
    lower, upper = neighbours.QuantisedVectors(left).product_bounds(
        neighbours.QuantisedVectors(right)
    )
    exact = left @ right.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower).mean() < 0.25 * exact.std()


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    for input_dfs in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert rows(neighbours.nearest_neighbours(*input_dfs)) == []


def test_ranks_vectors_with_extreme_double_values(spark):
    records = [
        (0, [1e200, 1e200]),
        (1, [1e200, -1e200]),
        (2, [5e-324, 0.0]),
        (3, [1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        records, "vec_id bigint, embedding array<double>"
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id = 0"), vectors_df
    )
    assert sorted(rows(result_df)) == [
        (0, 1, 3, 1e200),
        (0, 2, 2, 1e200 * 5e-324),
        (0, 3, 1, -float("inf")),
    ]
