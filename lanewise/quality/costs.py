"""Shipping cost analysis: outliers replaced or missed by cleaning, and approximate percentiles."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import OUTLIER_CUTOFF, cast_decimals_to_double
from lanewise.functions.parsing import parse_double
from lanewise.operators.combine import join_null_safe
from lanewise.operators.dedupe import first_per_key
from lanewise.operators.totals import grain_name
from lanewise.plans import orders
from lanewise.quality import trimming
from lanewise.sources.raw import read_raw
from lanewise.sources.scratch import materialize, release

ESTIMATED_QUANTILES = {"p50": 0.5, "p75": 0.75, "p99": 0.99}
MAX_COST_BINS = 500_000

# Pickle the trimming module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trimming)


def find_replaced_costs(raw_orders: DataFrame) -> DataFrame:
    """Return the clean orders whose cost was an outlier, with the original cost, z-score and replacement cost."""
    deduped_df = orders.materialize_distinct_orders(raw_orders)
    repaired_df = orders.repair_orders(
        deduped_df, orders.compute_cost_statistics(deduped_df)
    )
    return cast_decimals_to_double(
        repaired_df.where(orders.is_valid_order() & F.col("cost_outlier")).selectExpr(
            "order_id",
            "carrier_id",
            "order_value",
            "cost_before",
            "z_score",
            "shipping_cost AS cost_after",
        )
    )


def shipping_cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the outlier costs replaced during cleaning, for manual reconciliation against invoices."""
    return find_replaced_costs(read_raw(spark, source_dir, "raw_orders"))


def get_raw_amounts(raw_orders: DataFrame) -> DataFrame:
    """Return the carrier, cost and value from the first row per order ID, without imputation or rounding."""
    parsed_df = raw_orders.withColumns(
        {name: parse_double(name) for name in ("shipping_cost", "order_value")}
    )
    return first_per_key(parsed_df.dropna(subset="order_id"), ["order_id"]).select(
        "carrier_id", "shipping_cost", "order_value"
    )


def _trim_cost_bins(costs: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Bin each carrier's costs within its bounds, then trim until convergence or until a bound splits a bin."""
    histogram_df = (
        join_null_safe(costs, bounds_df, ["carrier_id"])
        .where("cost BETWEEN kept_min AND kept_max")
        .groupBy(
            "carrier_id",
            "rounds",
            "value_count",
            F.width_bucket("cost", "kept_min", "kept_max", MAX_COST_BINS),
        )
        .agg(
            F.expr("count(*) AS size"),
            F.expr("least(greatest(avg(cost), min(cost)), max(cost)) AS mean"),
            F.expr("var_pop(cost) AS variance"),
            F.expr("min(cost) AS least"),
            F.expr("max(cost) AS most"),
        )
    )
    return histogram_df.groupBy("carrier_id").applyInPandas(
        lambda bins: trimming.trim_histogram(bins, "carrier_id", OUTLIER_CUTOFF),
        "carrier_id string, rounds int, value_count bigint, kept_count bigint,"
        " kept_mean double, kept_std double, kept_min double, kept_max double, settled boolean",
    )


def trim_until_converged(amounts_df: DataFrame) -> DataFrame:
    """Iteratively remove outliers from each carrier's costs until none remain.

    The retained costs always form an interval, so the loop only tracks a lower and upper bound
    per carrier. Each task receives a bounded-size histogram of that interval instead of the
    individual costs, and one histogram usually covers many trimming iterations.
    """
    costs_df = materialize(
        amounts_df.selectExpr("carrier_id", "shipping_cost AS cost").dropna(
            subset="cost"
        ),
        "costs",
    )
    initial_bounds_df = costs_df.groupBy("carrier_id").agg(
        F.lit(0).alias("rounds"),
        F.count("*").alias("value_count"),
        F.min("cost").alias("kept_min"),
        F.max("cost").alias("kept_max"),
    )
    bounds_df = materialize(
        _trim_cost_bins(costs_df, materialize(initial_bounds_df, "cost-limits")),
        "cost-limits",
    )
    while not bounds_df.where("NOT settled").isEmpty():
        trimmed_df = _trim_cost_bins(costs_df, bounds_df.where("NOT settled"))
        previous_df = bounds_df
        bounds_df = materialize(
            bounds_df.where("settled").unionByName(trimmed_df), "cost-limits"
        )
        release(previous_df)
    release(costs_df)
    return bounds_df.drop("settled").withColumnRenamed("value_count", "cost_count")


def iterative_cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each carrier's normal cost range, trimming iteratively so large outliers do not mask smaller ones."""
    return trim_until_converged(
        get_raw_amounts(read_raw(spark, source_dir, "raw_orders"))
    )


def estimate_percentiles(amounts_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate cost and order value percentiles, per carrier and overall, in a single pass with bounded memory."""
    unpivoted_df = amounts_df.unpivot(
        "carrier_id", ["shipping_cost", "order_value"], "measure", "value"
    ).dropna(subset="value")
    percentiles = F.percentile_approx(
        "value", list(ESTIMATED_QUANTILES.values()), accuracy=round(4 / rank_error)
    )
    return (
        unpivoted_df.groupingSets(
            [["measure", "carrier_id"], ["measure"]], "measure", "carrier_id"
        )
        .agg(
            grain_name({0b00: "carrier", 0b01: "all"}).alias("scope"),
            F.count("*").alias("value_count"),
            percentiles.alias("estimates"),
        )
        .select(
            "measure",
            "scope",
            "carrier_id",
            "value_count",
            *[
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(ESTIMATED_QUANTILES)
            ],
        )
    )


def approx_cost_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report inexpensive estimates of the medians and upper percentiles used for cleaning and flagging."""
    return estimate_percentiles(
        get_raw_amounts(read_raw(spark, source_dir, "raw_orders"))
    )
