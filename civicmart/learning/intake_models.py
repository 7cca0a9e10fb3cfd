"""Models that predict a request's outcome from the features available at intake.

Both are linear models over hashed features, so they need no vocabulary and values unseen in
training contribute nothing. Identical examples are first aggregated into one weighted row, so
solver cost scales with the number of distinct examples rather than the number of requests.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.parsing import read_time
from civicmart.functions.text import standard_spelling
from civicmart.functions.times import elapsed_hours
from civicmart.learning import UNLIMITED_ITERATIONS
from civicmart.operators.frames import union_all
from civicmart.session import checkpoint

NUM_HASHED_FEATURES = 2**14
# L2 (ridge) penalty, expressed as the request count at which a coefficient is shrunk by half.
PRIOR_REQUESTS = 3.0
# The solver stops once the relative change in the objective falls below this value.
TOLERANCE = 1e-4


def train_resolution_model(
    requests: DataFrame, cutoff: datetime, path: str
) -> PipelineModel:
    """Fit ln(1 + hours) on requests created and closed before ``cutoff``; save to ``path``."""
    training = requests.filter(F.greatest("created_at", "closed_at") < cutoff)
    examples = (
        training.filter("resolution_time_hours >= 0")
        .groupBy(*_intake_features())
        .agg(
            F.avg(F.log1p("resolution_time_hours")).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    return _fit(LinearRegression(), examples, path)


def predict_resolution_hours(requests: DataFrame, path: str) -> DataFrame:
    """Score requests with a saved model; return ``predicted_hours`` and any ``actual_hours``."""
    features = requests.select(
        "unique_key", "resolution_time_hours", *_intake_features()
    )
    return (
        PipelineModel.load(path)
        .transform(features)
        .selectExpr(
            "unique_key",
            "resolution_time_hours AS actual_hours",
            "expm1(greatest(prediction, 0)) AS predicted_hours",
        )
    )


def with_due_outcome(records: DataFrame, as_of: datetime) -> DataFrame:
    """Keep source records with creation and due times, and add ``missed_due`` (null until due)."""
    timestamps = {
        f"{event}_at": read_time(f"{event}_date")
        for event in ("created", "closed", "due")
    }
    missed_due = F.when(
        F.col("due_at") < as_of, F.expr("closed_at IS NULL OR closed_at > due_at")
    )
    parsed = records.withColumns(timestamps).dropna(subset=["created_at", "due_at"])
    return parsed.withColumn("missed_due", missed_due)


def train_overdue_model(
    requests: DataFrame, cutoff: datetime, path: str
) -> PipelineModel:
    """Fit ``missed_due`` on requests created and due before ``cutoff``; save to ``path``."""
    training = requests.filter(F.greatest("created_at", "due_at") < cutoff).dropna(
        subset="missed_due"
    )
    examples = training.groupBy(
        *_due_features(), F.expr("double(missed_due) AS label")
    ).agg(F.count("*").alias("weight"))
    return _fit(LogisticRegression(), examples, path)


def predict_overdue_risk(requests: DataFrame, path: str) -> DataFrame:
    """Score requests with a saved model; ``risk`` is the probability of missing the due time."""
    features = requests.select("unique_key", "missed_due", *_due_features())
    risk = vector_to_array("probability")[1].alias("risk")
    return (
        PipelineModel.load(path)
        .transform(features)
        .select("unique_key", "missed_due", risk)
    )


def _intake_features() -> list[Column]:
    complaint = F.concat_ws(
        " / ", *map(standard_spelling, ("complaint_type", "descriptor"))
    )
    return [
        *(
            standard_spelling(name).alias(name)
            for name in ("agency", "complaint_type", "borough")
        ),
        complaint.alias("complaint"),
        F.weekday("created_at").cast("string").alias("weekday"),
    ]


def _due_features() -> list[Column]:
    log_hours_allowed = F.log1p(
        F.greatest(elapsed_hours("created_at", "due_at"), F.lit(0.0))
    )
    return [
        *_intake_features(),
        F.round(log_hours_allowed, 1).alias("log_hours_allowed"),
    ]


def _fit(
    estimator: LinearRegression | LogisticRegression, examples: DataFrame, path: str
) -> PipelineModel:
    feature_cols = [
        name for name in examples.columns if name not in ("label", "weight")
    ]
    # Add two low-weight examples with no features so an empty training set still yields a model.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.01D AS weight"
    )
    examples = checkpoint(union_all([examples, prior]))
    [(total_weight,)] = examples.agg(F.sum("weight")).collect()
    estimator.setParams(
        weightCol="weight",
        regParam=PRIOR_REQUESTS / total_weight,
        standardization=False,
        maxIter=UNLIMITED_ITERATIONS,
        tol=TOLERANCE,
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    model = Pipeline(stages=[hasher, estimator]).fit(examples)
    model.save(path)
    return model
