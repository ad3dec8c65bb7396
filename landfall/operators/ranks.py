"""Exact quantiles and exact-size samples per group, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from landfall.operators.joins import join_null_safe
from landfall.sources.scratch import materialize

SAMPLE_BUCKETS = 4096


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute per-group value counts (``rows``), cumulative counts (``up_to``) and ``total``.

    Null values get a row but are excluded from both totals. The windows run over distinct values,
    so this suits low-cardinality columns, such as a number of days.
    """
    window = Window.partitionBy(*keys)
    count = F.sum(when(isnotnull(value_col), col("rows")))
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "up_to": count.over(window.orderBy(value_col)),
                "total": count.over(window),
            }
        )
    )


def percentiles(value_col: str, percents: Mapping[str, int]) -> list[Column]:
    """Build aggregate expressions for nearest-rank percentiles over a ``histogram``."""
    return [
        expr(
            f"min(CASE WHEN 100 * up_to >= {percent} * total THEN {value_col} END) AS {name}"
        )
        for name, percent in percents.items()
    ]


class StratifiedSampler:
    """Sample exactly ``rate`` of each stratum, rounded up, from rows with a unique ``key``.

    Rows are bucketed by a seeded hash of the key. Bucket counts determine which buckets fill each
    stratum's quota, and only their rows are shuffled and ranked within each bucket. ``df`` is
    scanned twice, so it should be cheap to read.
    """

    def __init__(
        self, df: DataFrame, strata: Sequence[str], key: str, rate: float, seed: int
    ):
        if not 0 < rate <= 1:
            raise ValueError(
                f"the sampling rate must be above 0 and at most 1, not {rate}"
            )
        self._rows = df
        self._key = key
        self._cell = [*strata, "_bucket"]
        self._lot = xxhash64(key, lit(seed))

        window = Window.partitionBy(*strata)
        size = F.sum("count").over(window)
        # Use a decimal rate: with a double, floating-point error would round 7% of 100 up to 8.
        quota = ceil(size * lit(Decimal(str(rate)))).cast("bigint")
        remaining = (
            quota - F.sum("count").over(window.orderBy("_bucket")) + col("count")
        )
        counts = self._dealt(df).groupBy(*self._cell).count()
        buckets = counts.select(
            *self._cell, size.alias("stratum_size"), remaining.alias("_room")
        )
        self._open_cells = materialize(buckets.filter("_room > 0"))

    def sample(self) -> DataFrame:
        """Return the sampled rows with a ``stratum_size`` column."""
        rank = row_number().over(
            Window.partitionBy(*self._cell).orderBy(self._lot, self._key)
        )
        return (
            join_null_safe(
                self._dealt(self._rows), self._open_cells, self._cell, "inner"
            )
            .withColumn("_rank", rank)
            .filter("_rank <= _room")
            .select(*self._rows.columns, "stratum_size")
        )

    def shortlist(self, df: DataFrame) -> DataFrame:
        """Prefilter another DataFrame to roughly the sampling rate.

        All rows that match a sampled key and stratum are retained.
        """
        candidates = join_null_safe(
            self._dealt(df), self._open_cells, self._cell, "left_semi"
        )
        return candidates.drop("_bucket")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", pmod(self._lot, lit(SAMPLE_BUCKETS)))
