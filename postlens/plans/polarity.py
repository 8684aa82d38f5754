"""Training the polarity classifier and labelling every original status.

Labels come from resolved human ratings of statuses and from texts rated in earlier studies. Statuses whose id is divisible by 5
are held out: never trained on, and used to report accuracy next to the
lexicon rule's accuracy on the same statuses. The fitted model is saved with
Spark ML's writer so it can label new landings without retraining.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import clean_text
from postlens.operators import classifier as clf
from postlens.operators.ingest import latest_fetch, original_statuses, status_text
from postlens.operators.lookup import broadcast_if_small
from postlens.operators.ratings import predicted_class, resolve_rating_labels
from postlens.operators.sentiment import SentimentModel
from postlens.sources.sinks import checkpointed
from postlens.sources.sinks import write_table


@dataclass
class PolarityRun:
    predictions: DataFrame
    model_path: str
    report: DataFrame


def labeled_texts(statuses: DataFrame, ratings: DataFrame) -> DataFrame:
    """(tweet_id, label, cleaned_text) for statuses with an agreed label, from each one's latest fetch."""
    labels = checkpointed(
        resolve_rating_labels(ratings).where(F.col("label").isNotNull()).select(F.col("status_id").alias("id"), "label")
    )
    rated = statuses.join(broadcast_if_small(labels.select("id")), "id", "left_semi")
    return latest_fetch(rated).join(labels, "id").select(
        F.col("id").alias("tweet_id"), "label", clean_text(status_text()).alias("cleaned_text"), status_text().alias("text")
    )


def rated_labels(rated_texts: DataFrame) -> DataFrame:
    """(tweet_id, label, cleaned_text, text) of texts rated in earlier studies, in the same form as rated statuses.

    Labels are trimmed and lower-cased; texts with another label than the three are left out.
    """
    label = F.lower(F.trim("polarity"))
    return rated_texts.where(label.isin(clf.LABELS)).select(
        F.col("text_id").alias("tweet_id"), label.alias("label"), clean_text(F.col("text")).alias("cleaned_text"), "text"
    )


def with_features(model: SentimentModel, texts: DataFrame) -> DataFrame:
    """Texts with what the classifier looks at: the parts of their lexicon score, and their words and signs."""
    signs = texts.withColumn("signs", clf.text_signs(F.col("text"))).drop("cleaned_text", "text")
    return model.features(texts.select("tweet_id", "cleaned_text")).join(signs, "tweet_id")


def train_polarity_classifier(
    spark: SparkSession, statuses: DataFrame, ratings: DataFrame, rated_texts: DataFrame, model: SentimentModel, root: str
) -> PolarityRun:
    features = with_features(model, checkpointed(labeled_texts(statuses, ratings)))
    others = with_features(model, rated_labels(rated_texts))
    # The fit passes over its rows many times.
    training = checkpointed(features.where(~clf.held_out()).unionByName(others))
    fitted = clf.fit_polarity(training)
    model_path = f"{root}/model"
    fitted.write().overwrite().save(model_path)
    held = clf.predict_polarity(fitted, features.where(clf.held_out())).withColumn(
        "lexicon", predicted_class(F.when(F.col("n_tokens") > 0, F.col("score")))
    )
    report = held.agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.col("lexicon")).cast("double")).alias("lexicon_accuracy"),
    )
    write_table(report, f"{root}/held_out_accuracy")
    originals = original_statuses(statuses).select(
        F.col("id").alias("tweet_id"), clean_text(status_text()).alias("cleaned_text"), status_text().alias("text")
    )
    predictions = clf.predict_polarity(fitted, with_features(model, originals)).select("tweet_id", "predicted")
    return PolarityRun(predictions, model_path, spark.read.parquet(f"{root}/held_out_accuracy"))
