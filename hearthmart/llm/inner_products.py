"""Exact top-k inner product search, based on FEXIPRO (Li, Chan, Yiu and Mamoulis, 2017).

Queries and candidates are partitioned into blocks of bounded size, and each block pair is processed by one task.
The task scans candidates in descending norm order and prunes most of them with Cauchy-Schwarz bounds:

- once |query| * |candidate| is below the query's k-th best score, all remaining candidates can be skipped;
- after rotation onto the singular vectors, the leading components account for most of an inner product, and
  the remainder is at most the product of the two residual norms.

Bounds are used only for pruning. Scores use the original components, so integer vectors give exact integers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hearthmart.operators.frames import aggregate
from hearthmart.sources.scratch import materialize

BLOCK_COMPONENTS = 2**21
# Fraction of the total energy (sum of squared singular values) captured by the leading components.
HEAD_ENERGY = 0.8
_TILE = 256
# Rotation introduces rounding error, so bounds are relaxed by this fraction of the maximum possible product.
_TOLERANCE = 1e-9
# Below this squared norm, no inner product overflows a double. NaN and null also fail the comparison.
_SQUARED_LENGTH_LIMIT = 1e280
_MAX_INTEGER_SCORE = 2**63 - 2


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    squared_norm = "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * double(x))"
    valid_rows = df.filter(
        f"vec_id IS NOT NULL AND {squared_norm} < {_SQUARED_LENGTH_LIMIT}D"
    )
    return valid_rows.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{element_type}>) AS vector"
    )


def _row_products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute row-wise inner products, given a `bound` on their magnitude. Integers saturate on overflow."""
    products = np.einsum("ij,ij->i", left, right)
    if left.dtype.kind == "f" or bound < 2**62:
        return products
    float_products = np.einsum("ij,ij->i", left, right, dtype=float)
    overflowed = np.abs(float_products - products) > 2**62
    return np.where(
        overflowed,
        np.sign(float_products).astype(np.int64) * _MAX_INTEGER_SCORE,
        products,
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix


def _compute_singular_vectors(
    candidates: DataFrame, dim: int
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, by descending singular value, and the number of leading components."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        nonzero_indices = np.flatnonzero(gram)
        yield pa.record_batch(
            {"cell": nonzero_indices, "product": gram.flat[nonzero_indices]}
        )

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    sums = aggregate(partial_grams, ["cell"], "sum(product) AS product").toArrow()
    gram = np.zeros((dim, dim))
    gram.flat[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    rotation, energies, _ = np.linalg.svd(gram, hermitian=True)
    return (
        rotation,
        int(np.searchsorted(energies.cumsum(), HEAD_ENERGY * energies.sum())) + 1,
    )


def _to_bounding_vectors(
    vectors: np.ndarray, rotation: np.ndarray, head: int
) -> np.ndarray:
    """Return each rotated vector's leading components followed by its residual norm.

    The inner product of two such rows is an upper bound on that of the original vectors.
    """
    rotated = vectors @ rotation
    return np.column_stack(
        [rotated[:, :head], np.linalg.norm(rotated[:, head:], axis=1)]
    )


class NormSortedBlock:
    """A block of candidates sorted by descending norm. `products` counts the full inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, head: int
    ):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        self._rotation, self._head = rotation, head
        self._forms = _to_bounding_vectors(self._vectors, rotation, head)
        self.products = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> pa.Table:
        """Return the top `k` candidates in this block for each query."""
        norms = np.linalg.norm(queries, axis=1)
        bounding_vectors = _to_bounding_vectors(queries, self._rotation, self._head)
        sentinel = -np.iinfo(np.int64).max if queries.dtype.kind == "i" else -np.inf
        best_scores = np.full((len(queries), k), sentinel)
        best_ids = np.zeros((len(queries), k), np.int64)
        best_rows = np.arange(len(queries)).repeat(k)
        for start in range(0, len(self._ids), _TILE):
            skip_pruning = best_scores[:, -1] <= -_MAX_INTEGER_SCORE
            thresholds = np.where(
                skip_pruning,
                -np.inf,
                best_scores[:, -1] - _TOLERANCE * norms * self._lengths[start],
            )
            active = np.flatnonzero(norms * self._lengths[start] >= thresholds)
            if not len(active):
                break
            rows, offsets = np.nonzero(
                bounding_vectors[active] @ self._forms[start : start + _TILE].T
                >= thresholds[active, None]
            )
            rows = active[rows]
            ids = self._ids[start + offsets]
            scores = _row_products(
                queries[rows],
                self._vectors[start + offsets],
                norms.max() * self._lengths[start],
            )
            self.products += len(scores)
            is_better = (scores > best_scores[rows, -1]) | (
                scores == best_scores[rows, -1]
            ) & (ids < best_ids[rows, -1])
            if skip_own:
                is_better &= ids != query_ids[rows]
            rows = np.append(best_rows, rows[is_better])
            ids = np.append(best_ids, ids[is_better])
            scores = np.append(best_scores, scores[is_better])
            order = np.lexsort((ids, -scores, rows))
            top_k_indices = order[
                np.searchsorted(rows[order], np.arange(len(queries)))[:, None]
                + np.arange(k)
            ]
            best_scores = scores[top_k_indices]
            best_ids = ids[top_k_indices]
        is_filled = best_scores != sentinel
        result_query_ids = query_ids[is_filled.nonzero()[0]]
        return pa.table(
            {
                "query_id": result_query_ids,
                "vec_id": best_ids[is_filled],
                "score": best_scores[is_filled],
            }
        )


def _replicate_to_block_pairs(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    """Assign each row to a block and replicate it once per block of the other side."""
    return df.selectExpr(
        "*",
        f"int(pmod(lot, {n_blocks})) AS {block_col}",
        f"explode(sequence(0, {n_other_blocks - 1})) AS {other_col}",
    ).select("query_block", "candidate_block", "id", "vector")


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller id, and
    `skip_own` excludes candidates with the query's id. Only the dim x dim rotation matrix is broadcast.

    Rows are dropped if the id, the vector or any component is null, or if the norm is not finite or exceeds
    1e140. Integer scores saturate at 64 bits. Shorter vectors are zero-padded. Duplicate candidates are
    kept; queries are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    # The salt is computed once and materialized. It keeps blocks balanced even with duplicate ids or vectors.
    salt = xxhash64(monotonically_increasing_id())
    query_rows = aggregate(
        _select_valid_vectors(queries, element_type), ["id"], "max(vector) AS vector"
    )
    query_rows, candidate_rows = (
        materialize(df.withColumn("lot", salt))
        for df in (query_rows, _select_valid_vectors(candidates, element_type))
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
        for df in (query_rows, candidate_rows)
    )
    dim = max(query_dim, candidate_dim, 1)
    rotation, head = _compute_singular_vectors(candidate_rows, dim)
    n_query_blocks = max(math.ceil(n_queries * dim / block_components), 1)
    parallelism = candidate_rows.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        math.ceil(n_candidates * dim / block_components),
        math.ceil(parallelism / n_query_blocks),
    )
    batch_size = max(BLOCK_COMPONENTS // (_TILE * dim), 1)

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        (query_ids, vectors), candidate_arrays = (
            (table["id"].to_numpy(), _to_matrix(table["vector"].combine_chunks(), dim))
            for table in (query_table, candidate_table)
        )
        block = NormSortedBlock(*candidate_arrays, rotation, head)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, max(len(query_ids), 1), batch_size)
        )
        return pa.concat_tables(
            block.search(query_ids[batch], vectors[batch], k, skip_own)
            for batch in batches
        )

    replicated = (
        _replicate_to_block_pairs(
            query_rows,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        ),
        _replicate_to_block_pairs(
            candidate_rows,
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        ),
    )
    left, right = (df.groupBy("query_block", "candidate_block") for df in replicated)
    block_top_k = left.cogroup(right).applyInArrow(
        search_block_pair, f"query_id bigint, vec_id bigint, score {element_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
