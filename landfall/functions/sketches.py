"""Mergeable HyperLogLog (HLL) sketches for approximate distinct counts."""

# A sketch of 2^13 buckets takes about 4 KB and has a standard error of about 1%.
SKETCH_BITS = 13


def distinct_sketch_sql(column_name: str) -> str:
    """Return a SQL aggregate that builds an HLL sketch of a column's distinct non-null values.

    Values are hashed first because Spark's sketch rejects doubles and ignores empty strings.
    """
    return f"hll_sketch_agg(if({column_name} IS NULL, NULL, xxhash64({column_name})), {SKETCH_BITS})"
