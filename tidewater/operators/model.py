"""A decline-probability model for historical credit decisions, trained with Spark ML.

Logistic regression over partner, bureau and contract fields. Missing
numeric values are imputed with training medians, the product code is
one-hot encoded (unseen codes get their own slot) and numbers are
standardised. Training and scoring are distributed Spark ML stages; the
only values that reach the driver are the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["bureau_score", "months_with_arrears", "arrears_liability_ratio", "ead_amount"]
KEY = ["path", "request_pos", "unit_pos", "partner_pos", "proposal_pos"]


def label_of(decision) -> F.Column:
    """1 for DECLINED, 0 for APPROVED or REFERRED, NULL otherwise."""
    return (F.when(decision == "DECLINED", 1.0)
            .when(decision.isin("APPROVED", "REFERRED"), 0.0))


def decision_pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="product_code", outputCol="product_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["product_idx"], outputCols=["product_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed, outputCol="num_vec"),
        StandardScaler(inputCol="num_vec", outputCol="num_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["num_scaled", "product_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def fit_decision_model(rows: DataFrame) -> PipelineModel:
    """Fit on labeled rows (``label`` not NULL)."""
    train = rows.where(F.col("label").isNotNull()).withColumn(
        "product_code", F.coalesce(F.col("product_code"), F.lit("(none)")))
    return decision_pipeline().fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Decline probability of every row."""
    scored = model.transform(rows.withColumn("product_code", F.coalesce(F.col("product_code"), F.lit("(none)"))))
    return scored.select(*KEY, vector_to_array("probability")[1].alias("p_decline"))


def credit_decision_model(features: DataFrame, train_flag: F.Column) -> DataFrame:
    """Train on rows where ``train_flag`` holds, score every contract row.

    ``features`` is :func:`tidewater.operators.requests.decision_features`
    output; rows whose decision is NULL are scored but not trained on.
    """
    rows = features.withColumn("label", label_of(F.col("credit_decision"))).withColumn("_train", train_flag)
    model = fit_decision_model(rows.where(F.col("_train")))
    return score(model, rows)


def auc(scored_labeled: DataFrame) -> float:
    """Area under the ROC curve of (p_decline, label) rows."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_decline", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored_labeled)
