"""Price-direction classifiers with Spark MLlib.

The model input is the 28 features in their fixed order. A small SQL
stage inside the saved pipeline maps NaN inputs to 0.0 so that a tick
whose price text was 'NaN' can still be scored; the stored features keep
their NaN. Models are fitted on every day before the latest and scored on
the latest day. AUC is computed exactly (no down-sampling of the ROC
curve), so tied scores count one half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.constants import FEATURE_COLUMNS
from marketlens.functions.parsing import utc_date

SEED = 42
KEY = ("product_id", "trade_id")

# L2 penalties tried when tuning the logistic regression.
PENALTY_GRID = (0.0, 0.0001, 0.001, 0.01, 0.1)


def _input_stages(features=FEATURE_COLUMNS):
    cleaned = ", ".join(
        f"nanvl(coalesce(CAST({c} AS DOUBLE), 0D), 0D) AS {c}__in" for c in features
    )
    return [
        SQLTransformer(statement=f"SELECT *, {cleaned} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}__in" for c in features], outputCol="features"),
    ]


def logistic(reg_param: float = 0.001) -> Pipeline:
    """The shipped classifier: L2-penalised logistic regression with intercept."""
    return Pipeline(stages=[*_input_stages(), LogisticRegression(labelCol="label", regParam=reg_param)])


def decision_tree() -> Pipeline:
    """A tree whose leaves hold at least a fiftieth of the rows, so that none follows a few ticks."""
    tree = DecisionTreeClassifier(labelCol="label", maxDepth=5, minWeightFractionPerNode=0.02, seed=SEED)
    return Pipeline(stages=[*_input_stages(), tree])


def boosted_trees() -> Pipeline:
    return Pipeline(
        stages=[*_input_stages(), GBTClassifier(labelCol="label", maxIter=30, maxDepth=4, stepSize=0.1, seed=SEED)]
    )


def random_forest() -> Pipeline:
    return Pipeline(
        stages=[*_input_stages(), RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=6, seed=SEED)]
    )


def linear_svc() -> Pipeline:
    return Pipeline(stages=[*_input_stages(), LinearSVC(labelCol="label", regParam=0.01, maxIter=100)])


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("target").cast("double"))


@dataclass
class Split:
    train: DataFrame
    test: DataFrame


def split_last_day(training: DataFrame) -> Split:
    """Test is the latest UTC date present, train every earlier date.

    The latest date is one scalar read with a single aggregate.
    """
    dated = training.withColumn("_date", utc_date("timestamp"))
    last = dated.agg(F.max("_date")).first()[0]
    if last is None:
        empty = dated.where(F.lit(False)).drop("_date")
        return Split(empty, empty)
    return Split(
        dated.where(F.col("_date") < F.lit(last)).drop("_date"),
        dated.where(F.col("_date") == F.lit(last)).drop("_date"),
    )


def probability_scores(model: PipelineModel, df: DataFrame, keep=KEY + ("target",)) -> DataFrame:
    """Probability of class 1 and the 0/1 prediction (1 when probability > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(
        *keep,
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def margin_scores(model: PipelineModel, df: DataFrame, keep=KEY + ("target",)) -> DataFrame:
    """Signed decision value of a linear SVC and the 0/1 prediction (1 when margin > 0)."""
    scored = model.transform(df)
    m = vector_to_array("rawPrediction")[1]
    return scored.select(
        *keep,
        m.alias("margin"),
        F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def auc(scored: DataFrame, score_col: str, label_col: str = "target") -> float | None:
    """Exact area under the ROC curve (ties count one half); None without both classes."""
    counts = scored.agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    ).first()
    if not counts or counts["pos"] == 0 or counts["neg"] == 0:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored.withColumn("_label", F.col(label_col).cast("double")))


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    return pipeline.fit(labelled(train))


def fit_and_score(pipeline: Pipeline, split: Split, margin: bool = False) -> DataFrame:
    """Fit on train and score test rows."""
    model = fit(pipeline, split.train)
    return margin_scores(model, split.test) if margin else probability_scores(model, split.test)


def tune_logistic(split: Split, grid=PENALTY_GRID) -> tuple[float, float | None, PipelineModel]:
    """Choose the L2 penalty by AUC on the last training day; refit on all train.

    Returns the chosen penalty, its validation AUC and the refitted model.
    Ties go to the smaller penalty.
    """
    inner = split_last_day(split.train)
    best = None
    for penalty in sorted(grid):
        model = fit(logistic(penalty), inner.train)
        score = auc(probability_scores(model, inner.test), "probability")
        value = -1.0 if score is None else score
        if best is None or value > best[1]:
            best = (penalty, value, score)
    penalty, _, validation = best
    return penalty, validation, fit(logistic(penalty), split.train)


FAMILIES = {
    "logistic": (logistic, False),
    "decision_tree": (decision_tree, False),
    "boosted_trees": (boosted_trees, False),
    "random_forest": (random_forest, False),
    "svc": (linear_svc, True),
}
