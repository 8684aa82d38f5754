"""The Spark Porter stemmer against a direct reading of the 1980 paper."""

from pyspark.sql import functions as F

from postlens.functions.stemmer import with_porter_stem
from postlens.functions.text import clean_text, word_tokens
from postlens.sources.statuses import read_statuses
from tests import porter_oracle

# Words from the paper's worked examples for each step, plus edge cases of 'y' and digits.
PAPER_WORDS = [
    "caresses", "ponies", "ties", "caress", "cats", "feed", "agreed", "plastered", "bled", "motoring", "sing",
    "conflated", "troubled", "sized", "hopping", "tanned", "falling", "hissing", "fizzed", "failing", "filing",
    "happy", "sky", "relational", "conditional", "rational", "valenci", "hesitanci", "digitizer", "conformabli",
    "radicalli", "differentli", "vileli", "analogousli", "vietnamization", "predication", "operator", "feudalism",
    "decisiveness", "hopefulness", "callousness", "formaliti", "sensitiviti", "sensibiliti", "triplicate",
    "formative", "formalize", "electriciti", "electrical", "hopeful", "goodness", "revival", "allowance",
    "inference", "airliner", "gyroscopic", "adjustable", "defensible", "irritant", "replacement", "adjustment",
    "dependent", "adoption", "homologou", "communism", "activate", "angulariti", "homologous", "effective",
    "bowdlerize", "probate", "rate", "cease", "controll", "roll", "loving", "coffee", "yyy", "ayyy", "syzygy",
    "a1ing", "2009s", "ab", "a", "generalizations", "oscillators", "cannot", "gonna",
]

PAPER_RESULTS = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre", "plastered": "plaster",
    "motoring": "motor", "sing": "sing", "conflated": "conflat", "hopping": "hop", "falling": "fall",
    "filing": "file", "happy": "happi", "relational": "relat", "triplicate": "triplic", "revival": "reviv",
    "adoption": "adopt", "controll": "control", "roll": "roll", "loving": "love", "coffee": "coffe",
}


def _stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "token string")
    return {r.token: r.stem for r in with_porter_stem(df, "token").collect()}


def test_paper_examples(spark):
    stems = _stems(spark, PAPER_WORDS)
    for word, stem in PAPER_RESULTS.items():
        assert stems[word] == stem, word
    for word in PAPER_WORDS:
        assert stems[word] == porter_oracle.stem(word), word


def test_archive_vocabulary_matches_reading(spark, small_dir):
    st = read_statuses(spark, f"{small_dir}/statuses.parquet")
    text = F.coalesce(F.col("extended_tweet.full_text"), F.col("full_text"))
    vocab = st.select(F.explode(word_tokens(clean_text(text))).alias("token")).distinct()
    rows = with_porter_stem(vocab, "token").collect()
    assert len(rows) > 500
    bad = [(r.token, r.stem) for r in rows if r.stem != porter_oracle.stem(r.token)]
    assert bad == []


def test_stem_survives_pushed_down_filters(spark):
    df = spark.createDataFrame([("relational",), ("happy",)], "token string")
    out = with_porter_stem(df, "token").where(F.col("stem").isNotNull() & (F.length("stem") > 3))
    assert sorted(r.stem for r in out.collect()) == ["happi", "relat"]
