"""PCA whitening: center embeddings, project them onto their principal axes, and scale each axis to unit variance.

The covariance matrix is never computed, since squaring would lose half the precision of the low-variance components:

1. An aggregation computes the mean, which is exact for integer inputs.
2. Each task reduces its centered rows, block by block, to the triangular factor R of a QR decomposition. The factors
   are merged by tree reduction, so shuffle and collect sizes depend on the vector dimension, not the row count.
3. The final R has the same singular values and right singular vectors as the full centered matrix; ``bidiagonal``
   computes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmatch.llm.bidiagonal import EPSILON, Bidiagonal
from starmatch.llm.rows import sliced_arrow_udf
from starmatch.llm.vectors import vectors_to_matrix, matrix_to_vectors, is_finite_vector
from starmatch.plans.staging import literal_table
from starmatch.sources.store import StoredTable

# Number of R factors merged per task in the tree reduction.
_FAN_IN = 16
# Sums are serialized as exact fraction strings, and directions in row-major order.
_MODEL_SCHEMA = "count BIGINT, sums ARRAY<STRING>, directions ARRAY<DOUBLE>, variances ARRAY<DOUBLE>, total_variance DOUBLE"


@dataclass(frozen=True)
class CenteringModel:
    """Mean-centering statistics: the ``count`` of valid vectors and their per-dimension ``sums``.

    A vector is valid if all its entries are finite and it has the most common length (ties go to the longest).
    """

    count: int
    sums: tuple[Fraction, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> CenteringModel:
        vectors_df = df.select(F.col(column).alias("vector")).filter(
            is_finite_vector(F.col("vector"))
        )
        width_counts_df = vectors_df.groupBy(F.size("vector").alias("width")).count()
        count, width = width_counts_df.agg(F.max(F.struct("count", "width"))).first()[
            0
        ] or (0, 0)
        is_integral = isinstance(
            vectors_df.schema[0].dataType.elementType, IntegralType
        )
        entries_df = vectors_df.filter(F.size("vector") == width).select(
            F.posexplode("vector").alias("axis", "entry")
        )
        sums_df = entries_df.groupBy("axis").agg(
            F.sum(F.col("entry").cast("decimal(28)" if is_integral else "double"))
        )
        return cls(
            count, tuple(Fraction(total) for _, total in sorted(sums_df.collect()))
        )

    @property
    def width(self) -> int:
        return len(self.sums)

    @cached_property
    def mean(self) -> np.ndarray:
        return np.array([float(total / self.count) for total in self.sums])

    @cached_property
    def _lost_digits(self) -> np.ndarray:
        return np.array(
            [
                float(total / self.count - Fraction(rounded))
                for total, rounded in zip(self.sums, self.mean)
            ]
        )

    def usable(self, vector: Column) -> Column:
        """Return the vector as an array of doubles, or null if it is invalid."""
        return F.when(
            (F.size(vector) == self.width) & is_finite_vector(vector),
            vector.cast("array<double>"),
        )

    def centered(self, vectors: pa.ListArray) -> np.ndarray:
        """Subtract the mean and then its rounding error, to keep precision when the mean far exceeds the spread."""
        return vectors_to_matrix(vectors, self.width) - self.mean - self._lost_digits

    def triangular_factor(self, df: DataFrame, column: str) -> np.ndarray:
        """Compute the square factor R such that ``R.T @ R`` is the scatter matrix of the centered, valid vectors."""
        width = self.width

        def reduce_blocks(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
            factor = np.zeros((width, width))
            for block in blocks:
                factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
            yield pa.record_batch({"vector": matrix_to_vectors(factor)})

        def factorize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_blocks(
                self.centered(batch["vector"].drop_null()) for batch in batches
            )

        def merge_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_blocks(
                vectors_to_matrix(batch["vector"], width) for batch in batches
            )

        vectors_df = df.select(self.usable(F.col(column)).alias("vector"))
        factors_df = vectors_df.mapInArrow(factorize_partition, vectors_df.schema)
        num_partitions = vectors_df.rdd.getNumPartitions()
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            factors_df = factors_df.repartition(num_partitions).mapInArrow(
                merge_factors, vectors_df.schema
            )
        return vectors_to_matrix(factors_df.toArrow()["vector"].combine_chunks(), width)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The columns of ``directions`` are unit vectors, ordered by descending ``variances``. All variances are population
    variances (divided by the number of vectors).
    """

    centering: CenteringModel
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int | None = None
    ) -> WhiteningModel:
        """Fit the top ``components`` (default: all) on the valid vectors; see :class:`CenteringModel`.

        Duplicate rows count once per occurrence. Directions whose variance is within rounding error are dropped, so
        empty input, a single row or identical rows yield no components. Components with equal variance form an
        arbitrary orthonormal basis of their subspace. Each direction's largest-magnitude entry is positive.
        """
        centering = CenteringModel.of(df, column)
        factor = (
            centering.triangular_factor(df, column)
            if centering.width
            else np.zeros((0, 0))
        )
        if not factor.any():
            return cls(centering, np.zeros((centering.width, 0)), np.zeros(0), 0.0)
        factor = factor / math.sqrt(centering.count)
        scale = float(np.linalg.norm(factor))
        bidiagonal = Bidiagonal.of(factor / scale)
        singular_values = bidiagonal.singular_values()
        tolerance = EPSILON * (
            16 * centering.width + np.linalg.norm(centering.mean) / scale
        )
        singular_values = singular_values[singular_values > tolerance][:components]
        directions = bidiagonal.right_vectors(singular_values)
        signs = np.sign(
            directions[
                np.abs(directions).argmax(axis=0), np.arange(len(singular_values))
            ]
        )
        return cls(
            centering, directions * signs, (singular_values * scale) ** 2, scale**2
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load the latest model saved at ``path``."""
        count, sums, directions, variances, total_variance = (
            StoredTable(spark, path).read().first()
        )
        directions = np.array(directions).reshape(len(sums), len(variances))
        return cls(
            CenteringModel(count, tuple(map(Fraction, sums))),
            directions,
            np.array(variances),
            total_variance,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly, so that new vectors can be projected into exactly the same space."""
        sums = list(map(str, self.centering.sums))
        directions = self.directions.ravel().tolist()
        row = (
            self.centering.count,
            sums,
            directions,
            self.variances.tolist(),
            self.total_variance,
        )
        StoredTable(spark, path).replace(literal_table(spark, [row], _MODEL_SCHEMA))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` column, with one entry per component. It is null for invalid vectors."""
        centering = self.centering
        projection = self.directions / np.sqrt(self.variances)

        def whiten(vectors: pa.ListArray) -> pa.ListArray:
            whitened = matrix_to_vectors(
                centering.centered(vectors.drop_null()) @ projection
            )
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            return whitened.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        return df.withColumn(
            "whitened",
            sliced_arrow_udf(lambda: whiten, "ARRAY<DOUBLE>")(
                centering.usable(F.col(column))
            ),
        )


def compute_whitening_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or 0 with no vectors."""
    centering = CenteringModel.of(df, column)
    if not centering.width:
        return 0.0
    factor = centering.triangular_factor(df, column)
    return float(
        np.abs(factor.T @ factor / centering.count - np.eye(centering.width)).max()
    )
