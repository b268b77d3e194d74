import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fadeline.llm.top_k import quantize, segment_statistics, top_k_inner_products
from tests.llm.support import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -score


def test_distance_lower_bounds_tighten_with_smaller_segments():
    a, b = np.random.default_rng(0).integers(-20, 20, (2, 200, 61))
    bounds = [
        ((segment_statistics(a, size) - segment_statistics(b, size)) ** 2).sum(axis=1)
        for size in (32, 8, 2)
    ]
    assert (np.diff([*bounds, ((a - b) ** 2).sum(axis=1)], axis=0) > -1e-6).all()


@pytest.mark.parametrize(
    ("scale", "block_components"), [(1, 1 << 21), (10**7 + 1, 20_000)]
)
def test_matches_brute_force_with_ties_and_edge_cases(spark, scale, block_components):
    rng = random.Random(6)

    def generate_vector(size=19):
        offset = rng.randrange(-3, 4)
        return [scale * (offset + rng.randrange(-2, 3)) for _ in range(size)]

    repeated_vector = generate_vector()
    valid_rows = [
        (n, repeated_vector if n % 3 == 0 else generate_vector())
        for n in range(1, 2500)
    ]
    valid_rows += [
        (-100, [0] * 19),
        (-200, []),
        (-300, generate_vector(5)),
        (-400, generate_vector(22)),
    ]
    edge_cases = [
        (None, repeated_vector),
        (5000, None),
        (5100, [1, None]),
        (5200, [2**40]),
        valid_rows[99],
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + edge_cases, VECTOR_SCHEMA)
    )
    result = top_k_inner_products(
        vectors_df.filter("vec_id % 100 = 0"),
        vectors_df,
        7,
        block_components=block_components,
    )
    queries = [row for row in valid_rows if row[0] % 100 == 0]
    assert sorted(map(tuple, result.collect())) == list(
        reference_top_k(queries, valid_rows, 7)
    )


def test_few_or_no_candidates(spark):
    vectors_df = spark.createDataFrame([(0, [1, 2]), (1, [-3, 1])], VECTOR_SCHEMA)
    result = top_k_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df, 5, exclude_own_id=False
    )
    assert sorted(map(tuple, result.collect())) == [(0, 1, 0, 5), (0, 2, 1, -1)]
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert top_k_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    values = [-0.01, 0.5, float("nan"), float("-inf"), None, 3e38]
    df = spark.createDataFrame([(values,)], "x array<float>")
    assert df.select(quantize(col("x"), 64)).first()[0] == [
        -1,
        32,
        None,
        None,
        None,
        None,
    ]
