"""Predict which new users will delete their account within a week."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.times import instant
from annalake.operators.joins import salted_lookup
from annalake.operators.picks import first_per_key
from annalake.sources.events import user_events
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir
from annalake.storage.layer import Figures, Snapshot
from annalake.storage.scratch import stage, stage_and_measure

SCORES_TABLE = "deletion_risk"
# Key in `marks` that holds the saved model's path, relative to the silver layer root.
_MODEL_FOLDER = "deletion_risk_model"

_WEEK = timedelta(days=7)
_FEATURES = ["email_domain", "age_decade", "has_phone", "has_website"]
# Feature hashing keeps the model size fixed regardless of domain cardinality.
_HASHED_FEATURES = 1 << 14
# Precision of the Gaussian prior on each weight; it shrinks rare domains towards the base rate.
_PRIOR_PRECISION = 4.0


def label_signups(bronze: DataFrame) -> DataFrame:
    """Return sign-up features and the `deleted_in_week` label for users whose first event is a timestamped insert."""
    events = stage(
        user_events(
            bronze,
            "position",
            "source_ts",
            "change_type",
            "is_deleted",
            "email_domain",
            "birthday",
            "phone",
            "website",
        )
    )
    first_inserts = first_per_key(events, ["_id"], "position").where(
        (F.col("change_type") == "INSERT") & F.isnotnull("source_ts")
    )
    age_decade = F.floor((F.year("source_ts") - F.year("birthday")) / 10).cast("string")
    signups = stage(
        first_inserts.select(
            "_id",
            F.col("source_ts").alias("signup_ts"),
            "email_domain",
            age_decade.alias("age_decade"),
            F.isnotnull("phone").alias("has_phone"),
            F.isnotnull("website").alias("has_website"),
        )
    )
    deletions = events.where("is_deleted").select("_id", "source_ts").distinct()
    churned_users = (
        salted_lookup(
            deletions, signups.select("_id", "signup_ts"), ["_id"], "source_ts", "inner"
        )
        .where(
            F.col("source_ts").between(F.col("signup_ts"), F.col("signup_ts") + _WEEK)
        )
        .select("_id", F.lit(True).alias("deleted_in_week"))
        .distinct()
    )
    return signups.join(churned_users, "_id", "left").fillna(False, "deleted_in_week")


def fit(signups: DataFrame, n_signups: int) -> PipelineModel:
    """Fit a regularised logistic regression on `n_signups` labelled sign-ups."""
    # Add one featureless example per class so the fit is well defined even if the data lacks a class.
    pseudo_examples = signups.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("boolean").alias("deleted_in_week")
    )
    examples = signups.unionByName(pseudo_examples, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / (n_signups + 2), standardization=False, tol=1e-4
    )
    labelled = examples.withColumn("label", F.col("deleted_in_week").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def load_model(silver: Snapshot) -> PipelineModel:
    """Load the most recently trained model from a silver snapshot."""
    return PipelineModel.load(f"{silver.layer.root}/{silver.marks[_MODEL_FOLDER]}")


def score(model: PipelineModel, signups: DataFrame) -> DataFrame:
    """Return each sign-up with its outcome to date and its predicted `risk`, from 0 to 1."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(signups).select(
        "_id", "signup_ts", "deleted_in_week", risk.alias("risk")
    )


def train_and_score(lake: Lake, cutoff: datetime) -> Figures:
    """Train on sign-ups before the cutoff, save the model, and score the remaining ones with the saved model.

    ROC AUC is evaluated only on scored sign-ups whose first week has elapsed.
    """
    with lake.silver.commit() as commit:
        bronze = lake.bronze.read(BRONZE_TABLE)
        is_training = F.col("signup_ts") < instant(cutoff)
        signups, counts = stage_and_measure(
            label_signups(bronze), training=F.count_if(is_training)
        )
        folder = commit.new_folder(_MODEL_FOLDER, parent="models")
        fit(signups.where(is_training), counts["training"]).save(folder.uri)
        commit.marks[_MODEL_FOLDER] = f"models/{folder.name}"
        metrics = commit.replace(
            SCORES_TABLE, score(load_model(commit), signups.where(~is_training))
        )
        holdout = commit.read(SCORES_TABLE).where(
            F.col("signup_ts") + _WEEK <= bronze.agg(F.max("read_ts")).scalar()
        )
        return commit.record(
            SCORES_TABLE,
            rows_inserted=metrics["rows"],
            trained_on=counts["training"],
            held_out_auc=_auc(holdout),
        )


def _auc(scores: DataFrame) -> float | None:
    labelled, counts = stage_and_measure(
        scores.select("risk", F.col("deleted_in_week").cast("double").alias("label")),
        positives=F.sum("label"),
    )
    if counts["positives"] in (None, 0, counts["rows"]):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def deletion_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 15)
) -> DataFrame:
    """Train the first-week account deletion model and return risk scores for sign-ups from the cutoff onwards."""
    lake = create_lake_from_data_dir(spark, data_dir)
    train_and_score(lake, cutoff)
    return lake.silver.read(SCORES_TABLE)
