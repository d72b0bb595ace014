"""Predict the probability that an incident involves a firearm, without using its weapon code.

A high probability on an incident with no firearm code, or the reverse, flags a possibly miscoded
record. Offence is the strongest predictor, so it is target-encoded by its firearm rate. A
regularised logistic regression then adjusts for premises, precinct and time of day.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import day_part, is_firearm
from blotter.functions.dates import hour_from_hhmm
from blotter.functions.sql import double
from blotter.operators.joins import anti_join, lookup_join
from blotter.operators.rows import count_by
from blotter.sources.tables import load_periods
from blotter.workspace import checkpoint, new_scratch_path, create_literal_df

_CATEGORICAL_FEATURES = {
    "premises": "premis_cd",
    "precinct": "area",
    "day_part": day_part(),
    "watch": f"{hour_from_hhmm()} DIV 3",
}
_FEATURES = [
    "offence_cd",
    *(f"{expr} AS {name}" for name, expr in _CATEGORICAL_FEATURES.items()),
]
_NUM_HASHED_FEATURES = 2**13

# Expected effect size of a single category on the log odds; determines the L2 penalty.
_EFFECT_SIZE = 0.3

# Scale up the log-odds feature before fitting so that its coefficient is barely penalised.
_LOG_ODDS_SCALE = 4

_MIN_PROBABILITY = 1e-9


def train_firearm_model(incidents: DataFrame, model_path: str) -> None:
    """Fit the model and save it to a new directory at ``model_path``.

    Incidents with identical features are aggregated into weighted rows to keep iterations cheap.
    """
    spark = incidents.sparkSession
    label_expr = f"IF({is_firearm()}, 1D, 0D) AS label"
    samples = checkpoint(count_by(incidents, [*_FEATURES, label_expr], "weight"))
    log_odds_expr = (
        "ln((sum(weight * label) + 1) / (sum(weight * (1 - label)) + 1)) AS log_odds"
    )
    samples.groupBy("offence_cd").agg(F.expr(log_odds_expr)).write.parquet(
        f"{model_path}/offences"
    )

    # One featureless pseudo-observation per class keeps the fit finite on single-class data.
    prior = create_literal_df(
        spark, [(0.0, 1), (1.0, 1)], {"label": "double", "weight": "bigint"}
    )
    samples = samples.unionByName(prior, allowMissingColumns=True)
    [(total_weight,)] = samples.selectExpr("sum(weight)").collect()
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (total_weight * _EFFECT_SIZE**2),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    regression.fit(_with_feature_vectors(samples, model_path)).save(
        f"{model_path}/regression"
    )


def score_firearm_use(incidents: DataFrame, model_path: str) -> DataFrame:
    """Return each incident's ``report_no``, recorded ``is_firearm`` and predicted ``probability``."""
    model = LogisticRegressionModel.load(f"{model_path}/regression").setProbabilityCol(
        "chances"
    )
    features = incidents.selectExpr(
        "report_no", f"{is_firearm()} AS is_firearm", *_FEATURES
    )
    scored = model.transform(_with_feature_vectors(features, model_path))
    scored = scored.withColumn("chances", vector_to_array("chances"))
    epsilon = double(_MIN_PROBABILITY)
    probability_expr = (
        f"least(greatest(chances[1], {epsilon}), 1 - {epsilon}) AS probability"
    )
    return scored.selectExpr("report_no", "is_firearm", probability_expr)


def predict_firearm_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the older period and predict firearm probabilities for the newer period."""
    older, newer = load_periods(spark, data_dir).values()
    # Exclude reports that appear in both periods to prevent label leakage.
    training = anti_join(older, newer, ["report_no"])
    model_path = new_scratch_path(spark, "firearm-model")
    train_firearm_model(training, model_path)
    return score_firearm_use(newer, model_path)


def _with_feature_vectors(df: DataFrame, model_path: str) -> DataFrame:
    reader = df.sparkSession.read.schema("offence_cd int, log_odds double")
    df = lookup_join(
        df,
        reader.parquet(f"{model_path}/offences"),
        ["offence_cd"],
        "left",
        null_safe=True,
    )
    hasher = FeatureHasher(
        inputCols=["offence", *_CATEGORICAL_FEATURES],
        categoricalCols=list(_CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(
        df.selectExpr("*", f"{_LOG_ODDS_SCALE} * log_odds AS offence")
    )
