"""Learning polarity from human-rated texts with Spark ML.

Raters call weakly scored texts neutral, do not weigh positive and negative words alike, and react to words,
emoji and punctuation that no lexicon lists. The classifier learns, with a multinomial logistic regression, how the parts
of a text's lexicon score and its single words map to the three labels. Features come only from the text itself.
Training and prediction are distributed Spark ML jobs; nothing is collected.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["positive", "negative", "neutral"]

FEATURES = ["score", "pos", "neg", "n_tokens", "n_hits", "abs_score", "sq_score"]

#: Slots that words are hashed into, and rounds of fitting.
WORD_SLOTS, ROUNDS = 1 << 13, 30
#: Penalty on weights by their size, which leaves most words without any.
PENALTY = 0.005
#: A word, or a single sign that is neither a letter of the English alphabet, a digit nor white space.
SIGN_PATTERN = r"[a-z0-9']+|[^\sa-z0-9']"


def text_signs(text):
    """Lower-cased words, emoji and punctuation marks of a text; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(SIGN_PATTERN), 0)


def held_out(id_col: str = "tweet_id", folds: int = 5):
    """Statuses whose id is divisible by ``folds`` are kept out of training."""
    return F.pmod(F.col(id_col), F.lit(folds)) == 0


def label_index(label):
    """Class index of a polarity name, in the fixed order of ``LABELS``."""
    return (F.array_position(F.array(*[F.lit(n) for n in LABELS]), label) - 1).cast("double")


def with_derived(features: DataFrame) -> DataFrame:
    s = F.col("score")
    return features.withColumn("abs_score", F.abs(s)).withColumn("sq_score", s * s)


def polarity_pipeline(reg: float = PENALTY) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="signs", outputCol="sign_slots", numFeatures=WORD_SLOTS, binary=True),
            VectorAssembler(inputCols=[*FEATURES, "sign_slots"], outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label_index", family="multinomial", regParam=reg, elasticNetParam=1.0,
                maxIter=ROUNDS,
            ),
        ]
    )


def fit_polarity(training: DataFrame, reg: float = PENALTY) -> PipelineModel:
    """Fit on rows with the score features, ``signs`` and a ``label`` in positive/negative/neutral."""
    rows = with_derived(training).withColumn("label_index", label_index(F.col("label")))
    return polarity_pipeline(reg).fit(rows.where(F.col("label_index") >= 0))


def predict_polarity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (a polarity name) to rows carrying the score features and ``signs``."""
    scored = model.transform(with_derived(rows))
    lookup = F.array(*[F.lit(n) for n in LABELS])
    predicted = F.element_at(lookup, F.col("prediction").cast("int") + 1)
    return scored.withColumn("predicted", predicted).drop(
        "signs", "sign_slots", "features", "rawPrediction", "probability", "prediction", "abs_score", "sq_score"
    )

