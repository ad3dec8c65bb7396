"""Find the most frequent items in a table of counts without a global sort or single-task rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landfall.operators.ranks import histogram
from landfall.sources.scratch import Store

TIE_BREAK_BUCKETS = 1024


def approx_top_k(
    counts: DataFrame, group_keys: Sequence[str], item_column: str, k: int, store: Store
) -> DataFrame:
    """Return approximately the top ``k`` rows per group by count ``n``, never more than ``k``.

    The cutoff comes from a histogram of the counts, whose size grows only with the square root of
    their sum. A hash of the item breaks ties, so the cutoff can split a large set of equal counts.
    """
    rank = expr(
        f"-(n * {TIE_BREAK_BUCKETS} + pmod(xxhash64({item_column}), {TIE_BREAK_BUCKETS}))"
    )
    ranked = counts.withColumn("rank", rank)
    top_buckets = histogram(ranked, group_keys, "rank").filter(col("up_to") <= k)
    cutoffs = store(top_buckets.groupBy(*group_keys).agg(F.max("rank").alias("cutoff")))
    return (
        ranked.join(cutoffs, list(group_keys))
        .filter("rank <= cutoff")
        .select(*counts.columns)
    )
