"""Predict the probability of late delivery from features available at order time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.models.holdout import MID_YEAR
from lanewise.operators.combine import union_by_name
from lanewise.plans.star import open_star
from lanewise.sources.scratch import materialize, create_scratch_folder

FEATURES = (
    "carrier_id",
    "carrier_type",
    "service_level",
    "warehouse_id",
    "region",
    "priority_level",
    "season",
    "log_promised_days",
)

# L2 regularisation strength, independent of the number of orders.
_PRIOR_PRECISION = 8.0


def with_features(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the model's feature columns. ``log_promised_days`` is null if there is no expected delivery date."""
    promised_days = F.datediff("expected_delivery_date", "order_date")
    return orders.join(carriers, "carrier_id", "left").withColumns(
        {
            "season": F.col("order_quarter").cast("string"),
            "log_promised_days": F.when(promised_days < 0, 0.0).otherwise(
                F.log1p(promised_days)
            ),
        }
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features, which need no vocabulary and allow unseen values.

    Orders with identical features and label become one weighted row, so iteration cost does not grow with
    order count. A pseudo-observation of weight 0.5 is added per class so that a model can always be fitted.
    """
    observations = (
        train_df.dropna(subset="log_promised_days")
        .groupBy(*FEATURES, "is_late")
        .agg(F.count("*").alias("weight"))
    )
    pseudo_observations = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS is_late", "0.5D AS weight"
    )
    observations = materialize(
        union_by_name([observations, pseudo_observations]), "training-cells"
    )
    regression = LogisticRegression(
        labelCol="is_late",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / observations.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 14
    )
    return Pipeline(stages=[hasher, regression]).fit(observations)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add ``late_probability`` to orders with features. Orders with no expected delivery date cannot be late and score 0."""
    probability = F.when(F.isnull("log_promised_days"), 0.0).otherwise(
        vector_to_array(F.col("probability"))[1]
    )
    return model.transform(orders).select(
        *orders.columns, probability.alias("late_probability")
    )


def late_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = MID_YEAR,
) -> DataFrame:
    """Fit on orders placed before ``cutoff``, save the model, and score orders placed on or after ``cutoff``."""
    star = open_star(spark, data_dir)
    orders = with_features(star.orders(), star.carriers()).select(
        "order_id", "order_date", "is_late", *FEATURES
    )
    orders = materialize(orders, "features")
    path = f"{output_dir or create_scratch_folder(spark, 'models')}/late_risk_model"
    fit(orders.where(F.col("order_date") < cutoff)).write().overwrite().save(path)
    scored = score(
        PipelineModel.load(path), orders.where(F.col("order_date") >= cutoff)
    )
    return scored.select("order_id", "is_late", "late_probability")
