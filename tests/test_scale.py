"""Query plan tests for cluster scale: column pruning, skew handling and no unchecked broadcasts."""

import re

import pytest
from pyspark.sql.functions import expr, max_by

from landfall.catalog import QUERIES
from landfall.operators.joins import join_lookup, left_join_details
from landfall.plans import star
from landfall.plans.arrivals import current_arrivals
from landfall.sources.raw import Snapshot

# Lower Spark's size thresholds so that it treats a few thousand rows as a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df):
    return re.findall(
        r"(\w+):",
        re.search(r"ReadSchema: struct<(.*?)>", get_executed_plan(df)).group(1),
    )


@pytest.fixture
def arrivals(spark, small, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Snapshot(spark, small).arrivals


@pytest.mark.parametrize("builder", [star.fact_immigration, star.dim_immigrants])
def test_large_table_uses_partial_aggregation_before_single_shuffle(arrivals, builder):
    plan = get_executed_plan(builder(arrivals))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("Partial|partial_", pre_shuffle_plan)
    assert "SinglePartition" not in plan and "Python" not in plan


def test_scans_are_pruned_to_required_columns(arrivals):
    assert len(get_scanned_columns(star.fact_immigration(arrivals))) == 7
    required_columns = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "dtadfile"]
    assert get_scanned_columns(current_arrivals(arrivals, "res")) == required_columns


@pytest.mark.parametrize("name", ["preview_rows", "first_groups"])
def test_top_n_queries_avoid_full_sort(spark, small, name):
    assert "TakeOrderedAndProject" in get_executed_plan(QUERIES[name](spark, small))


@pytest.mark.parametrize(
    "name", ["extract_to_fact", "drop_leading_column", "iso_date_text"]
)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, small, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, small).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_joins_split_skewed_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = skewed_df.groupBy("key").count()
    for joined_df in join_lookup(skewed_df, lookup_df, ["key"]), left_join_details(
        lookup_df, skewed_df, "key"
    ):
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_executed_plan(
            joined_df
        ) and "BroadcastExchange" not in get_executed_plan(joined_df)

    aggregated_df = (
        join_lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(max_by("text", "count"))
    )
    assert len(aggregated_df.collect()) == 20_001 and "skew=true" in get_executed_plan(
        aggregated_df
    )


@pytest.mark.parametrize(
    "name", ["duplicate_conflicts", "join_inner_star", "link_travellers"]
)
def test_skewed_id_or_admission_number_triggers_skew_join(
    spark, small, configure, tmp_path, name
):
    snapshot = Snapshot(spark, small)
    skewed_column = "admnnum" if name == "link_travellers" else "cicid"
    skewed_df = snapshot.arrivals.withColumn(
        skewed_column, expr(f"if(hash(cicid) % 2 = 0, 1, {skewed_column})")
    )
    skewed_df.repartition(8).write.parquet(str(tmp_path / "arrivals_raw.parquet"))
    snapshot.label_lines.write.parquet(str(tmp_path / "label_lines.parquet"))

    configure(LARGE_SCALE_CONF)
    result_df = QUERIES[name](spark, str(tmp_path))
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)
