"""Check the pruned top-k search against a brute-force computation of every inner product."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hearthmart.crosscheck import build_sql
from hearthmart.llm import queries
from hearthmart.llm.inner_products import NormSortedBlock, find_top_inner_products
from tests.llm.support import make_vectors, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows


def brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def skewed_vectors(num_vectors):
    """Generate vectors whose norms and singular values decay steeply, like those of learned factors."""
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    return (
        rng.normal(size=(num_vectors, 16))
        * 0.6 ** np.arange(16)
        * rng.lognormal(size=(num_vectors, 1))
        @ rotation
    )


@pytest.mark.parametrize("kind", ["skewed", "ties", "huge"])
def test_blocked_search_matches_brute_force(spark, kind):
    rng = np.random.default_rng(2)
    matrix = {
        "skewed": skewed_vectors(1500),
        "ties": rng.integers(-1, 2, (1500, 3)),
        "huge": 1_000_000_000 + rng.integers(0, 3, (1500, 4)),
    }[kind]
    rows = list(zip(rng.permutation(1500).tolist(), matrix.tolist()))
    element_type = pa.from_numpy_dtype(matrix.dtype)
    queries_df = make_vectors(spark, rows[:700], element_type)
    candidates_df = make_vectors(spark, rows, element_type)
    result_df = find_top_inner_products(
        queries_df, candidates_df, 5, block_components=600 * matrix.shape[1]
    )
    assert_same_rows(result_df, brute_force(rows[:700], rows, 5))


def test_bounds_prune_most_inner_products():
    matrix = skewed_vectors(20_000)
    block = NormSortedBlock(
        np.arange(20_000),
        matrix,
        np.linalg.svd(matrix, full_matrices=False)[2].T,
        head=3,
    )
    result = block.search(np.arange(100), matrix[:100], k=5, skip_own=False)
    assert (
        result["vec_id"].to_pylist()
        == np.argsort(-matrix[:100] @ matrix.T)[:, :5].ravel().tolist()
    )
    assert block.products < 0.02 * 100 * 20_000


def test_handles_edge_cases(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 2)]
    rows += [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (None, [9.0, 9.0]),
        (-50, [0.0, 0.0]),
        (1, []),
        (2, [-1.0]),
    ]
    with_clashing_columns(make_vectors(spark, rows, pa.float32())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [(0, 1, -50, 0), (0, 2, 1, 0), (0, 3, 2, -65536)]
    expected += [(-50, rank, vec_id, 0) for rank, vec_id in enumerate([0, 0, 1, 2], 1)]
    assert_same_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


def test_includes_large_norm_vectors_and_saturates_scores_on_int64_overflow(spark):
    vectors_df = make_vectors(
        spark,
        [(1, [2**40, 1]), (2, [2**40, 0]), (3, [-(2**41), 0]), (4, [3, 1])],
        pa.int64(),
    )
    expected = [(1, 1, 2, 2**63 - 2), (1, 2, 4, 3 * 2**40 + 1), (1, 3, 3, 2 - 2**63)]
    assert_same_rows(
        find_top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 5),
        expected,
    )


def test_query_matches_reference_sql(spark, large_data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, large_data_dir),
        build_sql("nearest_embeddings"),
        large_data_dir,
    )
