"""Estimate the lead time to promise in order to meet a target on-time service level.

The model is an additive quantile regression in whole days. It starts from the quantile of all lead
times, then fits the factors sequentially, adjusting each factor level by the quantile of its
residuals.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.models.holdout import MID_YEAR
from lanewise.operators.combine import join_null_safe, join_skewed_lookup
from lanewise.plans.star import open_star
from lanewise.sources.scratch import materialize

FACTORS = (
    ("carrier_id",),
    ("warehouse_id", "customer_region"),
    ("priority_level", "order_quarter"),
    ("carrier_id",),
)
FEATURES = tuple(dict.fromkeys(name for factor in FACTORS for name in factor))

# The order count at which a factor level's adjustment is shrunk by half. Rarer levels are shrunk more.
_PRIOR_WEIGHT_ORDERS = 10


@dataclass(frozen=True)
class PromiseModel:
    """A base lead time in days, plus lookup tables of ``extra_days`` per factor level."""

    base_days: float
    adjustments: tuple[DataFrame, ...] = ()

    def promise(self, orders: DataFrame) -> DataFrame:
        """Add ``promised_days``. Unseen factor levels get no adjustment."""
        predictions = orders.withColumn("promised_days", F.lit(self.base_days))
        for adjustment in self.adjustments:
            predictions = join_null_safe(
                predictions, adjustment, adjustment.drop("extra_days").columns, "left"
            )
            predictions = predictions.withColumn(
                "promised_days", F.expr("promised_days + coalesce(extra_days, 0)")
            )
            predictions = predictions.drop("extra_days")
        return predictions.withColumn(
            "promised_days", F.greatest("promised_days", F.lit(0.0))
        )


def fit(train_df: DataFrame, service_level: float = 0.9) -> PromiseModel:
    """Fit the model on order counts grouped by features and lead time.

    Residuals are whole days, so the exact percentile's memory use is bounded by the number of distinct days.
    """
    counts = materialize(
        train_df.groupBy(*FEATURES, "lead_time_days").count(), "lead-time-cells"
    )
    residual_quantile = F.percentile(
        F.col("lead_time_days") - F.col("promised_days"), service_level, F.col("count")
    )
    shrinkage_factor = F.sum("count") / (F.sum("count") + _PRIOR_WEIGHT_ORDERS)
    model = PromiseModel(
        PromiseModel(0.0).promise(counts).agg(F.round(residual_quantile)).first()[0]
        or 0.0
    )
    for factor in FACTORS:
        adjustment = (
            model.promise(counts)
            .groupBy(*factor)
            .agg(F.round(residual_quantile * shrinkage_factor).alias("extra_days"))
        )
        model = PromiseModel(
            model.base_days, (*model.adjustments, materialize(adjustment, "extra-days"))
        )
    return model


def promise_lead_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Fit on delivered orders placed before ``cutoff``, and predict ``promised_days`` for those placed on or after it."""
    star = open_star(spark, data_dir)
    delivered = star.orders().where(
        "order_status = 'Delivered' AND actual_delivery_date IS NOT NULL"
    )
    orders = join_skewed_lookup(
        delivered,
        star.customers().selectExpr("customer_id", "region AS customer_region"),
        "customer_id",
    )
    orders = materialize(
        orders.select("order_id", "order_date", "lead_time_days", *FEATURES), "features"
    )
    model = fit(orders.where(F.col("order_date") < cutoff))
    predictions = model.promise(orders.where(F.col("order_date") >= cutoff))
    return predictions.select("order_id", "lead_time_days", "promised_days")
