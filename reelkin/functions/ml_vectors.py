"""Column expressions for the struct representation of Spark ML vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_SCHEMA = (
    "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
)
SPARSE, DENSE = 0, 1


def is_valid_vector(vector: Column) -> Column:
    """Check that values are finite and, if sparse, have strictly increasing, in-bounds indices."""
    indices = vector["indices"]
    values = vector["values"]
    all_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    has_valid_indices = (
        (F.array_size(indices) == F.array_size(values))
        & F.forall(indices, lambda index: (index >= 0) & (index < vector["size"]))
        & (indices == F.sort_array(F.array_distinct(indices)))
    )
    return all_finite & (
        (vector["type"] == DENSE) | ((vector["type"] == SPARSE) & has_valid_indices)
    )


def nonzero_entries(vector: Column) -> Column:
    """Return the nonzero entries of a valid vector as ``(index, value)`` structs."""

    def to_entry(value: Column, position: Column) -> Column:
        index = F.when(vector["type"] == DENSE, position).otherwise(
            F.get(vector["indices"], position)
        )
        return F.struct(index.alias("index"), value.alias("value"))

    return F.filter(
        F.transform(vector["values"], to_entry), lambda entry: entry["value"] != 0
    )


def sparse_vector_struct(size_col: str, indices_col: str, values_col: str) -> Column:
    """Build a struct with the same storage layout as a sparse Spark ML vector."""
    return F.struct(F.lit(SPARSE), size_col, indices_col, values_col).cast(
        VECTOR_SCHEMA
    )
