"""Words per post, on made-up posts."""

from postlens.operators.summary import word_count_stats


def test_words_between_spaces_and_tabs(spark):
    posts = spark.createDataFrame([("tea  is\tgood",), ("",), ("tea tea",)], "cleaned_text string")
    assert tuple(word_count_stats(posts).first()) == (1.6667, 3, 0)
    assert tuple(word_count_stats(posts.limit(0)).first()) == (None, None, None)
