"""Truncated SVD of L2-normalized user vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.operators.projection import Projector
from reelkin.operators.vectors import Vectors
from reelkin.session import run_concurrently
from reelkin.sources.parquet import store_parquet

# Block size per pass and basis size retained on restart, as multiples of the component count.
_SEARCHED, _KEPT = 4, 32
# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Directions:
    """Truncated SVD with descending singular values and one ``loadings`` column per component."""

    projector: Projector
    singular_values: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(
        cls,
        user_vectors: Vectors,
        n_components: int,
        tolerance: float = 1e-5,
        seed: int = 42,
    ) -> "Directions":
        """Fit up to ``n_components`` components with a restarted block Krylov method.

        Each pass over the users processes a block of vectors, so convergence takes about ten passes
        instead of the hundreds a single-vector method needs. Singular values are accurate to about
        ``tolerance`` squared.
        """
        projector = Projector(user_vectors)
        n_features = len(projector.indices)
        basis = np.empty((n_features, 0))
        gram_products = np.empty((n_features, 0))
        eigenvalues = np.empty(0)
        block = np.random.default_rng(seed).standard_normal(
            (n_features, _SEARCHED * n_components)
        )
        while (block := _orthonormalize_against(block, basis)).size:
            basis = np.hstack([basis, block])
            gram_products = np.hstack([gram_products, projector.pull_back(block)[0]])
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
            top_indices = np.argsort(-eigenvalues)[: _KEPT * n_components]
            eigenvalues = eigenvalues[top_indices]
            eigenvectors = eigenvectors[:, top_indices]
            basis = basis @ eigenvectors
            gram_products = gram_products @ eigenvectors

            residuals = (gram_products - basis * eigenvalues)[
                :, : _SEARCHED * n_components
            ]
            thresholds = np.maximum(
                tolerance * eigenvalues, _NOISE_TOLERANCE * eigenvalues[0]
            )[: _SEARCHED * n_components]
            unconverged = np.linalg.norm(residuals, axis=0) > thresholds
            if not unconverged[:n_components].any():
                break
            block = residuals[:, unconverged]
        component_indices = np.flatnonzero(
            eigenvalues[:n_components] > _NOISE_TOLERANCE * eigenvalues.max(initial=0)
        )
        return cls(
            projector,
            np.sqrt(eigenvalues[component_indices]),
            _normalize_signs(basis[:, component_indices]),
        )

    def summary(self) -> DataFrame:
        """Return ``(component, singular_value, energy_share)`` for each component."""
        energy_shares = self.singular_values**2 / max(1, self.projector.rows.count())
        return self._frame(
            component=self._components,
            singular_value=self.singular_values,
            energy_share=energy_shares,
        )

    def bucket_loadings(self) -> DataFrame:
        """Return ``(component, bucket, loading)`` for the buckets in use."""
        buckets, components = np.meshgrid(
            self.projector.indices.astype(np.int32), self._components
        )
        return self._frame(
            component=components.ravel(),
            bucket=buckets.ravel(),
            loading=self.loadings.T.ravel(),
        )

    def user_coordinates(self) -> DataFrame:
        """Return ``(user_id, coordinates)`` with one value per component."""
        return self.projector.project(self.loadings).withColumnRenamed("id", "user_id")

    def save(self, output_dir: str) -> None:
        """Write ``<output_dir>/loadings`` and ``<output_dir>/coordinates``."""
        run_concurrently(
            self.projector.rows.sparkSession,
            lambda: store_parquet(self.bucket_loadings(), f"{output_dir}/loadings"),
            lambda: store_parquet(self.user_coordinates(), f"{output_dir}/coordinates"),
        )

    @property
    def _components(self) -> np.ndarray:
        return np.arange(1, len(self.singular_values) + 1, dtype=np.int32)

    def _frame(self, **columns: np.ndarray) -> DataFrame:
        return self.projector.rows.sparkSession.createDataFrame(pa.table(columns))


def _orthonormalize_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against an orthonormal basis, dropping dependent directions."""
    # The second pass reorthogonalizes to remove floating-point error left by the first.
    for _ in range(2):
        block = block / np.linalg.norm(block, axis=0)
        block -= basis @ (basis.T @ block)
        eigenvalues, eigenvectors = np.linalg.eigh(block.T @ block)
        block = block @ eigenvectors[:, eigenvalues > _NOISE_TOLERANCE]
    return block / np.linalg.norm(block, axis=0)


def _normalize_signs(loadings: np.ndarray) -> np.ndarray:
    """Resolve each component's sign ambiguity so that its loadings have a non-negative sum."""
    return loadings * np.where(loadings.sum(axis=0) < 0, -1, 1)
