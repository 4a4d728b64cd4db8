"""Estimate the separate effects of carrier, warehouse and month on lateness.

Raw late rates are confounded: a carrier serving poorly performing warehouses looks worse than it is.
A ridge regression on all three factors estimates each effect while controlling for the others.
"""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import metrics
from lanewise.operators.combine import union_by_name
from lanewise.operators.totals import roll_up_totals, aggregate_totals
from lanewise.plans.star import open_star
from lanewise.sources.scratch import materialize

FACTORS = {
    "carrier": "carrier_id",
    "warehouse": "warehouse_id",
    "month": "order_year_month",
}

_NO_LIMIT = 2**31 - 1


def _build_term_name(factor: Column, value_col: str) -> Column:
    """Build the regression term name ``factor=value``, or just ``factor`` when the value is null."""
    return F.concat_ws("=", factor, value_col)


def compute_adjusted_late_rates(orders: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute the raw and adjusted (intercept plus effect) late rate for each factor level.

    The model minimises the per-order squared errors plus ``penalty`` times the squared effects. Orders
    with identical factor levels are aggregated into one weighted row. The L2 penalty is applied as one
    zero-label pseudo-observation per effect, which leaves the intercept unpenalised and behaves the same
    in both solvers that Spark selects between based on the number of features.
    """
    order_factors = orders.select(
        *[F.col(column).alias(factor) for factor, column in FACTORS.items()], "is_late"
    )
    totals = materialize(aggregate_totals(order_factors, *FACTORS), "factor-cells")
    factor_levels = totals.unpivot(
        ["total_orders", "late_orders"], list(FACTORS), "factor", "factor_value"
    )
    factor_levels = roll_up_totals(factor_levels, "factor", "factor_value").select(
        "factor",
        "factor_value",
        "total_orders",
        metrics.late_rate().alias("raw_late_pct"),
    )
    if totals.isEmpty():
        return factor_levels.withColumn("adjusted_late_pct", F.col("raw_late_pct"))

    intercept_term = F.lit("constant")
    level_term = _build_term_name(F.col("factor"), "factor_value")
    observations = totals.select(
        F.array(
            intercept_term,
            *[_build_term_name(F.lit(factor), factor) for factor in FACTORS],
        ).alias("terms"),
        metrics.late_rate().alias("label"),
        F.col("total_orders").cast("double").alias("weight"),
    )
    pseudo_observations = factor_levels.select(
        F.array(level_term).alias("terms"),
        F.lit(0.0).alias("label"),
        F.lit(penalty).alias("weight"),
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_NO_LIMIT
    ).fit(observations)
    regression = LinearRegression(
        weightCol="weight",
        predictionCol="adjusted_late_pct",
        fitIntercept=False,
        maxIter=10_000,
        tol=1e-15,
    )
    model = regression.fit(
        encoder.transform(union_by_name([observations, pseudo_observations]))
    )
    level_features = encoder.transform(
        factor_levels.withColumn("terms", F.array(intercept_term, level_term))
    )
    return model.transform(level_features).drop("terms", "features")


def carrier_warehouse_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rates by carrier, warehouse and month, each adjusted for the other two factors."""
    return compute_adjusted_late_rates(open_star(spark, data_dir).orders())
