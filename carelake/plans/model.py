"""Readmission model on the gold feature table (Spark MLlib).

Rows whose ``original_patient_id`` is divisible by 5 are held out for
testing; the model is fitted on the others and sees only the 20 predictors
(no ids, label or timestamp).  Missing numeric predictors are replaced by -1
so that every row gets a score, and rows with equal predictors get equal
scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import GOLD_PREDICTORS

TARGET = "target_readmitted_30_days"
CATEGORICAL = ("gender",)
NUMERIC = tuple(c for c in GOLD_PREDICTORS if c not in CATEGORICAL)
HOLDOUT_MODULUS = 5


def in_test(id_col: str = "original_patient_id"):
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def model_inputs(gold: DataFrame) -> DataFrame:
    """Predictors ready for the pipeline: NULL numbers as -1; NULL and blank
    genders as their own named categories."""
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC}
    g = F.col("gender")
    cols["gender"] = F.when(g.isNull(), F.lit("(null)")).when(F.trim(g) == "", F.lit("(blank)")).otherwise(g)
    return gold.withColumns(cols)


def readmission_pipeline(seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCol="gender", outputCol="_gender_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=["_gender_idx"], outputCols=["_gender_vec"], handleInvalid="keep", dropLast=False)
    assembler = VectorAssembler(inputCols=[*NUMERIC, "_gender_vec"], outputCol="_features", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="_features", labelCol="_label", maxIter=20, maxDepth=4, stepSize=0.1, subsamplingRate=0.8, seed=seed
    )
    return Pipeline(stages=[indexer, encoder, assembler, gbt])


def train_readmission_model(gold: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on labelled training rows only; optionally save the fitted model."""
    train = model_inputs(gold).filter(F.col(TARGET).isNotNull() & ~in_test()).withColumn("_label", F.col(TARGET).cast("double"))
    model = readmission_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def load_readmission_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def risk_scores(gold: DataFrame, model: PipelineModel) -> DataFrame:
    """Probability of readmission for every gold row, with its split."""
    scored = model.transform(model_inputs(gold))
    return scored.select(
        F.col("original_patient_id").cast("long"),
        F.when(in_test(), 1).otherwise(0).cast("int").alias("in_test"),
        vector_to_array(F.col("probability"))[1].alias("risk_score"),
        F.col(TARGET),
    )


def evaluate(gold: DataFrame, model: PipelineModel) -> DataFrame:
    """n_train, n_test, test_positive_rate and test AUC (ties count half)."""
    scores = risk_scores(gold, model).filter(F.col(TARGET).isNotNull())
    test = scores.filter(F.col("in_test") == 1).withColumn("_label", F.col(TARGET).cast("double"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    counts = scores.agg(
        F.count_if(F.col("in_test") == 0).alias("n_train"),
        F.count_if(F.col("in_test") == 1).alias("n_test"),
        F.try_divide(
            F.count_if((F.col("in_test") == 1) & (F.col(TARGET) == 1)).cast("double"),
            F.count_if(F.col("in_test") == 1).cast("double"),
        ).alias("test_positive_rate"),
        F.count_if((F.col("in_test") == 1) & (F.col(TARGET) == 1)).alias("_pos"),
        F.count_if((F.col("in_test") == 1) & (F.col(TARGET) == 0)).alias("_neg"),
    ).first()
    spark = gold.sparkSession
    auc = evaluator.evaluate(test) if counts["_pos"] and counts["_neg"] else None
    return spark.createDataFrame(
        [(int(counts["n_train"]), int(counts["n_test"]), counts["test_positive_rate"], auc)],
        "n_train BIGINT, n_test BIGINT, test_positive_rate DOUBLE, test_auc DOUBLE",
    )


def feature_importance(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Predictors ranked by the model's split-gain importance (the gender
    indicator columns are summed into one predictor)."""
    gbt = model.stages[-1]
    weights = gbt.featureImportances.toArray().tolist()
    scores = {name: weights[i] for i, name in enumerate(NUMERIC)}
    scores["gender"] = float(sum(weights[len(NUMERIC):]))
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank INT, feature STRING, importance DOUBLE")
