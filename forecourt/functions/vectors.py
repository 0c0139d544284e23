"""Build MLlib feature vectors from plain columns."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
)

from forecourt.schemas import schema

_SPARSE_VECTOR_TYPE = 0


def build_feature_vector(
    numeric_cols: Sequence[str], index_cols: Sequence[str], size: int
) -> Column:
    """Build a vector of ``numeric_cols`` (null as NaN) followed by a 1 at each non-null index.

    MLlib's one-hot encoder would add an attribute name for every position to the query plan.
    Building the vector from its JSON form stays in the JVM and costs the same for any size.
    """
    values = array(*[coalesce(col(name), lit(math.nan)) for name in numeric_cols])
    if not index_cols:
        return array_to_vector(values)
    one_hot_indices = array_compact(array(*index_cols))
    sparse_vector = struct(
        lit(_SPARSE_VECTOR_TYPE).alias("type"),
        lit(size).alias("size"),
        concat(lit(list(range(len(numeric_cols)))), one_hot_indices).alias("indices"),
        concat(values, array_repeat(lit(1.0), F.size(one_hot_indices))).alias("values"),
    )
    vector_json = to_json(struct(sparse_vector.alias("vector")))
    return from_json(vector_json, schema(vector=VectorUDT()))["vector"]
