"""Audits of rule violations in the raw orders and lines, and of the corrections applied during cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import ORDER_STATUSES, PRIORITY_LEVELS
from lanewise.functions.arithmetic import (
    to_double,
    is_outlier,
    or_zero,
    percent,
    z_score,
)
from lanewise.functions.parsing import match_label, parse_date, parse_double
from lanewise.operators.combine import attach_scalar_columns, union_by_name
from lanewise.operators.profiling import union_table_profiles, aggregate_by_label
from lanewise.plans import order_lines, orders
from lanewise.plans.facts import is_late
from lanewise.schemas import COST
from lanewise.sources.raw import read_raw

# Maps each rule name to the SQL predicate that is true when a parsed row violates it.
ORDER_RULES = {
    "delivery_after_order": "actual_delivery_date < order_date",
    "cost_not_negative": "shipping_cost < 0",
    "value_positive": "order_value <= 0",
    "status_known": "order_status IS NULL",
    "priority_known": "priority_level IS NULL",
    "cost_not_outlier": "cost_outlier",
    "carrier_present": "carrier_id IS NULL",
    "delivery_date_present": "actual_delivery_date IS NULL",
}
LINE_RULES = {
    "quantity_positive": "quantity IS NULL OR quantity <= 0",
    "discount_in_range": "discount NOT BETWEEN 0 AND 1",
}

# Maps each counter name to the flag column that cleaning sets on the affected orders.
REPAIR_COUNTERS = {
    "carriers_imputed": "carrier_imputed",
    "delivery_dates_imputed": "delivery_imputed",
    "costs_imputed": "cost_imputed",
    "cost_outliers": "cost_outlier",
    "incoherent_dates": "delivery_incoherent",
    "unknown_statuses": "status_unknown",
}


def count_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows checked and the rows matching each rule's violation predicate, in a single pass."""
    count_exprs = {
        name: [
            F.count("*").alias("checked_rows"),
            F.count_if(F.expr(predicate)).alias("violations"),
        ]
        for name, predicate in rules.items()
    }
    return aggregate_by_label(df, "rule_name", count_exprs)


def _count_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    row_count = or_zero(F.sum("count"))
    count_exprs = [
        row_count.alias("checked_rows"),
        (row_count - F.count("*")).alias("violations"),
    ]
    return aggregate_by_label(
        df.groupBy(key).count(), "rule_name", {f"{key}_unique": count_exprs}
    )


def count_raw_rule_violations(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Count violations of each rule across all raw rows, including duplicates, using unrounded values."""
    parsed_orders_df = raw_orders.withColumns(
        {
            **{
                name: parse_date(name)
                for name in ("order_date", "actual_delivery_date")
            },
            **{name: parse_double(name) for name in ("shipping_cost", "order_value")},
            "order_status": match_label("order_status", ORDER_STATUSES),
            "priority_level": match_label("priority_level", PRIORITY_LEVELS),
        }
    )
    cost_stats_df = parsed_orders_df.agg(
        F.avg("shipping_cost").alias("mean"),
        F.stddev_pop("shipping_cost").alias("deviation"),
    )
    is_cost_outlier = is_outlier(
        z_score("shipping_cost", F.col("mean"), F.col("deviation"))
    )
    parsed_orders_df = attach_scalar_columns(
        parsed_orders_df, cost_stats_df
    ).withColumn("cost_outlier", is_cost_outlier)
    parsed_lines_df = raw_lines.withColumns(
        {name: parse_double(name) for name in ("quantity", "discount")}
    )
    return union_table_profiles(
        {
            "raw_orders": union_by_name(
                [
                    _count_duplicate_ids(raw_orders, "order_id"),
                    count_violations(parsed_orders_df, ORDER_RULES),
                ]
            ),
            "raw_order_lines": count_violations(parsed_lines_df, LINE_RULES),
        }
    ).select("rule_name", "table_name", "checked_rows", "violations")


def quality_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the raw extracts against the eleven declared data-quality rules."""
    return count_raw_rule_violations(
        read_raw(spark, source_dir, "raw_orders"),
        read_raw(spark, source_dir, "raw_order_lines"),
    )


def compute_cleaning_counters(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return a single row with the number of rows each cleaning step dropped or changed, and the fill values used."""
    deduped_df = orders.materialize_distinct_orders(raw_orders)
    cost_stats = orders.compute_cost_statistics(deduped_df)
    order_counts_df = orders.repair_orders(deduped_df, cost_stats).agg(
        F.count("*").alias("distinct_orders"),
        *[F.count_if(flag).alias(counter) for counter, flag in REPAIR_COUNTERS.items()],
        F.count_if(~orders.is_valid_order()).alias("dropped_orders"),
    )
    valid_ids_df = deduped_df.where(orders.is_valid_order()).selectExpr(
        "order_id", "true AS has_order"
    )
    line_counts_df = (
        order_lines.distinct_lines(raw_lines)
        .groupBy("order_id")
        .count()
        .join(valid_ids_df, "order_id", "left")
        .agg(
            or_zero(F.sum("count")).alias("distinct_lines"),
            or_zero(F.expr("sum(count) FILTER (WHERE has_order IS NULL)")).alias(
                "orphan_lines"
            ),
        )
    )
    return attach_scalar_columns(order_counts_df, line_counts_df).select(
        (raw_orders.groupBy().count().scalar() - F.col("distinct_orders")).alias(
            "duplicate_orders"
        ),
        *REPAIR_COUNTERS,
        "dropped_orders",
        (raw_lines.groupBy().count().scalar() - F.col("distinct_lines")).alias(
            "duplicate_lines"
        ),
        "orphan_lines",
        F.lit(cost_stats.commonest_carrier).alias("mode_carrier"),
        to_double(F.lit(cost_stats.replacement).cast(COST)).alias("cost_p99"),
    )


def cleaning_audit_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report audit counters for all changes made during cleaning."""
    return compute_cleaning_counters(
        read_raw(spark, source_dir, "raw_orders"),
        read_raw(spark, source_dir, "raw_order_lines"),
    )


def compute_imputation_effect(raw_orders: DataFrame) -> DataFrame:
    """Compare each carrier's reported late rate with the rate excluding imputed carriers and delivery dates.

    Cleaning treats orders with a missing delivery date as on time and imputes missing carriers with the
    mode. ``worst_case_late_pct`` instead counts every missing or inconsistent delivery date as late.
    """
    repaired_df = orders.repair_without_costs(orders.distinct_orders(raw_orders)).where(
        orders.is_valid_order()
    )
    is_delivery_imputed = F.expr("delivery_imputed OR delivery_incoherent")
    is_observed = ~(is_delivery_imputed | F.col("carrier_imputed"))
    is_late_order = is_late() == 1
    return repaired_df.groupBy("carrier_id").agg(
        F.count("*").alias("total_orders"),
        F.count_if(is_observed).alias("stated_orders"),
        percent(F.count_if(is_late_order), F.count("*")).alias("late_rate_pct"),
        percent(F.count_if(is_late_order & is_observed), F.count_if(is_observed)).alias(
            "stated_late_pct"
        ),
        percent(F.count_if(is_late_order | is_delivery_imputed), F.count("*")).alias(
            "worst_case_late_pct"
        ),
    )


def delivery_imputation_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how sensitive each carrier's late rate is to imputation."""
    return compute_imputation_effect(read_raw(spark, source_dir, "raw_orders"))
