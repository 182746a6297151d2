"""Learned helpers: department suggestions and overdue-risk scores (Spark ML).

Both train distributed models on the task table itself: naive Bayes needs
one aggregation pass over the token counts, and logistic regression runs
iterative distributed gradient steps, so neither collects training data.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.scoring import as_date
from taskgrid.functions.status import open_sql
from taskgrid.operators.changes import utc_date
from taskgrid.plans.history import daily_versions
from taskgrid.vocab import DEPARTMENTS

# Hashed vocabulary size: the model holds (departments x TEXT_FEATURES) weights, whatever the data size.
TEXT_FEATURES = 1 << 16


def _department_text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit(""))))


def department_pipeline(smoothing: float = 0.5) -> Pipeline:
    """Letters-only tokens of title and description, TF-IDF, multinomial naive Bayes."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^\\p{L}]+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="_tf", outputCol="_features"),
            NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def labelled_departments(tasks: DataFrame) -> DataFrame:
    """Training rows: tasks whose department is exactly one of the twelve."""
    return tasks.where(F.col("department").isin(*DEPARTMENTS))


@dataclasses.dataclass
class DepartmentModel:
    labels: list[str]
    model: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``suggested_department`` (always one of the trained departments)."""
        scored = self.model.transform(_department_text(rows))
        names = F.array(*[F.lit(x) for x in self.labels])
        out = scored.withColumn("suggested_department", F.element_at(names, F.col("prediction").cast("int") + 1))
        return out.drop("_text", "_tokens", "_tf", "_features", "rawPrediction", "probability", "prediction")


def fit_department_model(training: DataFrame) -> DepartmentModel:
    """Fit on rows with a valid department (title and description are the only inputs)."""
    training = training.select("title", "description", "department").persist()
    try:
        indexer = StringIndexer(inputCol="department", outputCol="_label", stringOrderType="alphabetAsc").fit(training)
        model = department_pipeline().fit(indexer.transform(_department_text(training)))
    finally:
        training.unpersist()
    return DepartmentModel(list(indexer.labels), model)


def suggest_department(tasks: DataFrame) -> DataFrame:
    """(id, suggested_department) for tasks whose department is null, '' or off-list."""
    model = fit_department_model(labelled_departments(tasks))
    unknown = tasks.where(F.col("department").isNull() | ~F.col("department").isin(*DEPARTMENTS))
    return model.predict(unknown.select("id", "title", "description")).select("id", "suggested_department")


# --- overdue risk -----------------------------------------------------------------

CATEGORICAL = ("priority", "department")
NUMERIC = ("lead_days", "has_follow_up", "text_length", "started")
RISK_FIELDS = ("priority", "department", "start_date", "due_date", "follow_up_date", "description", "status")


def _category(c: str):
    """A category value usable as a feature name: null and blank text get a marker."""
    v = F.col(c)
    return F.when(v.isNull(), F.lit("(none)")).when(F.trim(v) == "", F.lit("(blank)")).otherwise(v)


def risk_features(tasks: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Open tasks on the eve of their due day, with what was known then and, once known, the outcome.

    Every state comes from the replayed click log. A task that was open at the
    end of the day before its due day is one training row: its label is 1 if it
    was still open, with the same due date, when the due day ended. Rows to
    score are the tasks open on ``as_of`` that are due then or later.
    """
    last = as_date(as_of)
    start = changes.agg(F.min(utc_date("changed_at")).alias("day")).first()["day"] or as_of
    versions = daily_versions(tasks, changes, min(start, as_of), as_of, fields=RISK_FIELDS).where(open_sql() & F.col("due_date").isNotNull())
    on = lambda day: day.between(F.col("day_from"), F.col("day_to"))
    still_open = versions.where(on(F.col("due_date"))).select("id", "due_date", F.lit(1.0).alias("_late"))
    past = versions.where(on(F.date_sub("due_date", 1)) & (F.col("due_date") < last)).join(still_open, ["id", "due_date"], "left")
    known = past.withColumn("label", F.coalesce("_late", F.lit(0.0))).withColumn("to_score", F.lit(False))
    ahead = versions.where(on(last) & (F.col("due_date") >= last))
    rows = known.drop("_late").unionByName(ahead.withColumn("label", F.lit(None).cast("double")).withColumn("to_score", F.lit(True)))
    return rows.select(
        "id",
        "due_date",
        _category("priority").alias("priority"),
        _category("department").alias("department"),
        F.coalesce(F.datediff("due_date", "start_date"), F.lit(0)).cast("double").alias("lead_days"),
        F.col("follow_up_date").isNotNull().cast("double").alias("has_follow_up"),
        F.coalesce(F.length("description"), F.lit(0)).cast("double").alias("text_length"),
        (F.col("status") != "Not Started").cast("double").alias("started"),
        "label",
        "to_score",
    )


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in CATEGORICAL], outputCols=[f"_{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"_{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=indexers + [encoder, assembler, model])


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Fit on rows with a known outcome; the training rows are cached for the iterations."""
    training = features.where(F.col("label").isNotNull()).persist()
    try:
        return risk_pipeline().fit(training)
    finally:
        training.unpersist()


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("risk", vector_to_array("probability")[1])


def predict_overdue_risk(tasks: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """(id, due_date, risk) for open tasks not yet due, risk in [0, 1]."""
    features = risk_features(tasks, changes, as_of)
    model = fit_risk_model(features)
    return score_risk(model, features.where(F.col("to_score"))).select("id", "due_date", "risk")
