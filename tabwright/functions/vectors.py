"""Expressions for building and unpacking MLlib sparse vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values.

    A JSON round trip is the only way to produce a ``VectorUDT`` without leaving the JVM.
    """
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(fields.alias("vector"))), schema)["vector"]


def explode_sparse_vector(vector: Column | str) -> Column:
    """Explode a sparse vector into one row per stored entry, with its index and value. Use in ``select``."""
    fields = unwrap_udt(vector)
    return inline(arrays_zip(fields["indices"], fields["values"]))


def has_entries(vector: Column | str) -> Column:
    """Check whether the sparse vector has any stored entries."""
    return F.size(unwrap_udt(vector)["indices"]) > 0


def to_dense_array(vector: Column | str) -> Column:
    """Convert a vector to a dense array. Use this before passing dense vectors to Python workers.

    Otherwise their null indices make Arrow serialization quadratic in the number of rows per batch.
    """
    # Reuse a dense vector's existing array; MLlib's conversion would box every element.
    fields = unwrap_udt(vector)
    return when(fields["indices"].isNull(), fields["values"]).otherwise(
        vector_to_array(vector)
    )
