"""Randomized singular value decomposition of a sparse matrix stored as DataFrame rows (Halko et al., 2011)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_repeat, collect_list, lit, zip_with

from skyclass.llm.batches import flatten_to_numpy, map_rows

OVERSAMPLING = 8


def right_singular_vectors(
    rows: DataFrame, n_columns: int, rank: int, passes: int = 3, seed: int = 1
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors as columns, or fewer if the matrix has a lower rank.

    ``rows`` should be materialized and have the array columns ``columns`` (distinct indices) and ``values``. A random
    subspace is multiplied by the Gram matrix once per pass, and the final product is decomposed within that subspace.
    """
    product = np.random.default_rng(seed).normal(
        size=(n_columns, min(n_columns, rank + OVERSAMPLING))
    )
    for _ in range(passes):
        subspace = np.linalg.qr(product)[0]
        product = _gram_product(rows, subspace)
    eigenvalues, eigenvectors = np.linalg.eigh(subspace.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1][
        :rank
    ]
    return (subspace @ eigenvectors[:, top_indices]).astype(np.float32)


def _gram_product(rows: DataFrame, subspace: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ subspace``. Each task multiplies its own rows, and Spark sums the partial products."""
    multiply = partial(_partial_gram_product, subspace.astype(np.float32))
    partials_df = map_rows(
        rows.select("columns", "values"), multiply, "column int, share array<double>"
    )
    zero = array_repeat(lit(0.0), subspace.shape[1])
    vector_sum = aggregate(
        collect_list("share"), zero, lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    )
    sums = partials_df.groupBy("column").agg(vector_sum.alias("sum")).toArrow()
    product = np.zeros_like(subspace)
    product[sums["column"].to_numpy()] = flatten_to_numpy(sums["sum"]).reshape(
        -1, subspace.shape[1]
    )
    return product


def _partial_gram_product(
    subspace: np.ndarray, rows: Iterable[tuple[list[int], list[float]]]
) -> Iterator[tuple]:
    partial_product = np.zeros(subspace.shape)
    for columns, values in rows:
        partial_product[columns] += np.outer(
            values, np.array(values) @ subspace[columns]
        )
    return (
        (column, partial_product[column])
        for column in np.flatnonzero(partial_product.any(axis=1))
    )
