"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from lanewise.commands import commands
from lanewise.measures.evaluation import evaluate_measures
from lanewise.operators.combine import join_skewed_lookup
from lanewise.operators.dedupe import first_per_key
from lanewise.plans.star import StoredStar
from lanewise.reports import delays, overview, warehouses
from tests.building import order, write_source


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def never_broadcasting(spark):
    """Return a session with automatic broadcast joins disabled and a 4 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.shuffle.partitions", 64)
    return session


def test_report_uses_single_scan_with_column_pruning(never_broadcasting, small):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(overview.order_status_split(never_broadcasting, small)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "source_row",
        "order_id",
        "order_date",
        "order_status",
        "order_value",
    ]


def test_partial_deduplication_runs_before_shuffle(spark, small):
    plan = get_executed_plan(delays.delay_distribution(spark, small))
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_orders_join_line_totals_without_extra_shuffle(never_broadcasting, small):
    plan = get_executed_plan(
        warehouses.warehouse_monthly_load(never_broadcasting, small)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(order_(line_)?id", plan)) == 3


def test_worst_delayed_orders_avoids_global_sort(spark, small):
    plan = get_executed_plan(delays.worst_delayed_orders(spark, small))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_report_filters_are_pushed_down_to_fact_scan(never_broadcasting, messy_star):
    filters = {"year_quarter": "2024-Q1", "region": "Africa", "date_to": "2024-02-20"}
    plan = get_executed_plan(
        evaluate_measures(
            StoredStar(never_broadcasting, messy_star),
            ["late_rate_pct"],
            ["carrier_name"],
            filters,
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-Q1", plan)
    assert (
        "EqualTo(region,Africa)" in plan
        and "LessThanOrEqual(order_date,2024-02-20)" in plan
    )


@pytest.mark.parametrize("job", ["run_star_schema_job", "customer_delivery_scorecard"])
def test_job_reads_and_deduplicates_raw_orders_once(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    commands()[job](
        session, write_source(tmp_path, raw_orders=[order("A"), order("A"), order("B")])
    ).collect()
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = session._jsparkSession.sharedState().statusStore()
    executions = status_store.executionsList(
        max(status_store.executionsCount() - 60, 0), 60
    )
    plans = "".join(
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    )
    assert plans.count(f"{tmp_path}/raw_orders.parquet") == 1


def test_skewed_partition_is_split_when_dimension_is_too_large_to_broadcast(
    never_broadcasting,
):
    ids_df = never_broadcasting.range(60_000, numPartitions=8)
    skewed_df = ids_df.select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id"),
    )
    dimension_df = first_per_key(
        ids_df.selectExpr("id AS key", "id AS source_row"), ["key"]
    )
    joined_df = join_skewed_lookup(skewed_df, dimension_df, "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        "carrier_scorecard",
        "dashboard_cards_by_filter",
        "daily_order_backlog",
        "evaluate_measures_ad_hoc",
        "reporting_wide_view",
        "demand_forecast",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    never_broadcasting, small, query
):
    never_broadcasting.conf.set("spark.sql.shuffle.partitions", 4)
    plan = get_executed_plan(commands()[query](never_broadcasting, small))
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)
