"""Latent semantic analysis using a randomised SVD of a distributed TF-IDF passage matrix.

The matrix A has one row per passage and one column per hashed term, and is never materialised.
Following Halko, Martinsson and Tropp (2011), a random term basis is multiplied by A^T A a few
times. Each task multiplies its own passages and Spark sums the partial products by term block.
Only the basis, whose size is fixed by the configuration, is collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadtiers.llm.batches import Columns, count_cells, map_partitions
from threadtiers.llm.passages import Passages
from threadtiers.plans.lineage import short_lived_results, spooled

# Products are shuffled in blocks of this many 32-bit floats, keyed by their start offset.
_BLOCK_CELLS = 1 << 12
_BLOCK_SCHEMA = "first bigint, cells binary"


@dataclass(frozen=True)
class SvdConfig:
    """SVD parameters. A basis takes ``4 * n_terms * (rank + oversampling)`` bytes."""

    n_terms: int = 1 << 15
    rank: int = 128
    oversampling: int = 16
    power_iterations: int = 1
    seed: int = 42


def compute_idf(texts_df: DataFrame, n_terms: int) -> np.ndarray:
    """Return each term's smoothed IDF over all passages of ``text``. The padding term gets 0."""

    def extract_distinct_terms(batch: pa.RecordBatch) -> np.ndarray:
        terms = Passages.of(batch["text"], n_terms).terms()
        distinct_terms = terms[
            (np.diff(terms, axis=1, prepend=-1) != 0) & (terms < n_terms)
        ]
        # Use the padding term's slot to count passages.
        return np.concatenate([distinct_terms, np.full(len(terms), n_terms)])

    counts = count_cells(texts_df, extract_distinct_terms, n_terms + 1)
    idf = np.log((counts[-1] + 2) / (counts + 1)).astype(np.float32)
    idf[-1] = 0
    return idf


def randomised_svd(
    texts_df: DataFrame, idf: np.ndarray, config: SvdConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the TF-IDF matrix's top singular values and right singular vectors (as columns).

    Each passage of a ``text`` is scaled so its squared norm equals ``weight``. ``texts_df`` is read
    ``power_iterations + 2`` times. A low-rank matrix yields fewer than ``rank`` values.
    """
    rng = np.random.default_rng(config.seed)
    basis = rng.standard_normal(
        (len(idf), config.rank + config.oversampling), np.float32
    )
    for _ in range(config.power_iterations + 1):
        product = _multiply_gram_matrix(texts_df, idf, basis)
        eigvals, eigvecs = _eigenpairs(
            _inner_products(product, product), tolerance=1e-10
        )
        basis = product @ (eigvecs / np.sqrt(eigvals)).astype(np.float32)
    product = _multiply_gram_matrix(texts_df, idf, basis)
    eigvals, eigvecs = _eigenpairs(_inner_products(basis, product), tolerance=1e-5)
    return np.sqrt(eigvals[: config.rank]), basis @ eigvecs[:, : config.rank].astype(
        np.float32
    )


def single_pass_svd(
    texts_df: DataFrame, idf: np.ndarray, initial_basis: np.ndarray, config: SvdConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate :func:`randomised_svd` in one pass, using the same paper's Nystrom method.

    The basis is ``initial_basis`` extended with random columns. A^T A is reproduced exactly on
    that basis, so ``initial_basis`` should span the most important directions.
    """
    rng = np.random.default_rng(config.seed)
    basis = rng.standard_normal(
        (len(idf), config.rank + config.oversampling), np.float32
    )
    basis /= basis.shape[1] ** 0.5
    basis[:, : initial_basis.shape[1]] = initial_basis
    product = _multiply_gram_matrix(texts_df, idf, basis)
    eigvals, eigvecs = _eigenpairs(_inner_products(basis, product), tolerance=1e-5)
    factor = product @ (eigvecs / np.sqrt(eigvals)).astype(np.float32)
    eigvals, eigvecs = _eigenpairs(_inner_products(factor, factor), tolerance=1e-5)
    singular_vals = np.sqrt(eigvals[: config.rank])
    return singular_vals, factor @ (eigvecs[:, : config.rank] / singular_vals).astype(
        np.float32
    )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, np.finfo(np.float32).tiny)[:, None]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in double precision, upcasting in chunks to limit memory use."""
    chunks = zip(np.array_split(left, 16), np.array_split(right, 16))
    return sum(a.T.astype(float) @ b for a, b in chunks)


def _eigenpairs(
    symmetric_matrix: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above rounding error, in descending order, and their eigenvectors."""
    eigvals, eigvecs = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(eigvals > tolerance * eigvals.max(initial=0))[::-1]
    return eigvals[top_indices], eigvecs[:, top_indices]


def _multiply_gram_matrix(
    texts_df: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply A^T A by ``basis`` in one pass over the texts."""
    sc = texts_df.sparkSession.sparkContext
    broadcast_basis = sc.broadcast(basis * idf[:, None])
    # Use one task per core, since each task emits a full product regardless of its input size.
    texts_df = texts_df.coalesce(sc.defaultParallelism)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(broadcast_basis.value.shape, np.float32)
        for batch in batches:
            passages = Passages.of(batch["text"], len(idf) - 1)
            scales = batch["weight"].to_numpy()[passages.text] / _squared_norms(
                passages, idf
            )
            vectors = (
                passages.times(broadcast_basis.value)
                * scales.astype(np.float32)[:, None]
            )
            passages.add_transposed_times(vectors, total)
        offsets = range(0, total.size, _BLOCK_CELLS)
        blocks = (total.ravel()[offset : offset + _BLOCK_CELLS] for offset in offsets)
        yield {"first": offsets, "cells": [block.tobytes() for block in blocks]}

    with short_lived_results(texts_df.sparkSession):
        partial_df = map_partitions(
            texts_df, multiply_partition, _BLOCK_SCHEMA
        ).repartition("first")
        sums = spooled(
            map_partitions(partial_df, _sum_blocks, _BLOCK_SCHEMA), "product"
        ).toArrow()
    broadcast_basis.destroy()
    product = np.zeros(basis.size, np.float32)
    for offset, values in _iter_blocks(sums):
        product[offset : offset + len(values)] = values
    return product.reshape(basis.shape) * idf[:, None]


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = defaultdict(np.float64)
    for batch in batches:
        for offset, values in _iter_blocks(batch):
            sums[offset] += values
    yield {
        "first": list(sums),
        "cells": [s.astype(np.float32).tobytes() for s in sums.values()],
    }


def _iter_blocks(blocks: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for offset, buffer in zip(blocks["first"].to_pylist(), blocks["cells"].to_pylist()):
        yield offset, np.frombuffer(buffer, np.float32)


def _squared_norms(passages: Passages, idf: np.ndarray) -> np.ndarray:
    """Return each TF-IDF row's squared norm. A term in both strips contributes ``4 * idf**2``."""
    terms = passages.terms()
    return (idf[terms] ** 2 * np.where(np.diff(terms, axis=1, prepend=-1), 1, 3)).sum(
        axis=1
    )
