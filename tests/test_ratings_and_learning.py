"""Label resolution on made-up ratings, and the classifier's quality bar."""

import datetime as dt

from postlens import jobs
from postlens.operators.ratings import rater_consistency, resolve_rating_labels


def test_label_resolution_rules(spark):
    t = dt.datetime(2025, 3, 1)
    later = dt.datetime(2025, 3, 2)
    # Made-up ratings: rater 2 changes their mind, rater 3 is padded, rater 4 is invalid.
    rows = [
        (1, 1, "positive", t), (1, 2, "negative", t), (1, 2, "Positive", later), (1, 3, " negative ", t),
        (1, 4, "unsure", t), (2, 1, "neutral", t), (2, 2, "positive", t), (3, 1, None, t),
    ]
    ratings = spark.createDataFrame(rows, "status_id long, rater_id long, polarity string, rated_at timestamp")
    labels = {r.status_id: r for r in resolve_rating_labels(ratings).collect()}
    assert set(labels) == {1, 2}
    assert (labels[1].n_raters, labels[1].label, labels[1].votes_for_label) == (3, "positive", 2)
    assert (labels[2].n_raters, labels[2].label, labels[2].votes_for_label) == (2, None, 1)
    per_rater = {r.rater_id: r for r in rater_consistency(ratings).collect()}
    assert (per_rater[3].n_rated, per_rater[3].n_with_label, per_rater[3].n_agree) == (1, 1, 0)
    assert (per_rater[1].n_rated, per_rater[1].n_with_label, per_rater[1].agree_rate) == (2, 1, 1.0)


def test_classifier_meets_lexicon_on_held_out(spark, medium_dir, scratch):
    from postlens.plans.polarity import train_polarity_classifier
    from postlens.sources.tables import read_table

    run = train_polarity_classifier(
        spark, jobs._statuses(spark, medium_dir), jobs._ratings(spark, medium_dir), read_table(spark, medium_dir, "rated_texts"),
        jobs._model(spark, medium_dir), scratch,
    )
    report = run.report.collect()[0]
    assert report.n_held_out > 0
    assert report.accuracy >= report.lexicon_accuracy + 0.05
    predictions = run.predictions
    assert predictions.count() == predictions.select("tweet_id").distinct().count()
    assert {r.predicted for r in predictions.select("predicted").distinct().collect()} <= {"positive", "negative", "neutral"}
