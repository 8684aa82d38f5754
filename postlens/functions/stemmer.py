"""Porter's suffix-stripping stemmer (Porter, 1980, steps 1a to 5b) as Spark expressions.

Spark has no stemmer, and a Python UDF would leave the JVM for every word. Here
each step is one projection of built-in expressions, so a vocabulary of any
size is stemmed inside Spark. The word is paired with its consonant/vowel map:
one character per letter, ``v`` for a, e, i, o, u and for a ``y`` that follows
a consonant, ``c`` for everything else (digits included). Porter's measure
``m`` of a stem is then the number of ``vc`` pairs in the stem's map.

Within a step only the longest matching suffix is considered; when its
condition fails the word passes through unchanged. Words of one or two
characters are never changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Step 2 rules, (m > 0): suffix -> replacement, as published in 1980.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]

# Step 3 rules, (m > 0): suffix -> replacement.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 suffixes, removed when (m > 1); "ion" also needs the stem to end in s or t.
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def consonant_map(word: Column) -> Column:
    """``c``/``v`` string of the word, left to right, with Porter's rule for ``y``."""
    return F.aggregate(
        F.split(word, ""),
        F.lit(""),
        lambda acc, ch: F.concat(
            acc,
            F.when(ch.isin("a", "e", "i", "o", "u"), F.lit("v"))
            .when(ch == "y", F.when((acc == "") | acc.endswith("v"), F.lit("c")).otherwise(F.lit("v")))
            .otherwise(F.lit("c")),
        ),
    )


class _Word:
    """Helpers over a (word, map) pair of columns for conditions on a stem."""

    def __init__(self, word: Column, cv: Column):
        self.w = word
        self.cv = cv
        self.n = F.length(word)

    def ends(self, suffix: str) -> Column:
        return self.w.endswith(suffix)

    def stem(self, cut: int) -> Column:
        return self.w.substr(F.lit(1), self.n - cut)

    def stem_cv(self, cut: int) -> Column:
        return self.cv.substr(F.lit(1), self.n - cut)

    def m(self, cut: int) -> Column:
        return F.regexp_count(self.stem_cv(cut), F.lit("vc"))

    def has_vowel(self, cut: int) -> Column:
        return self.stem_cv(cut).contains("v")

    def double_consonant(self, cut: int) -> Column:
        stem, scv = self.stem(cut), self.stem_cv(cut)
        return (
            (F.length(stem) >= 2)
            & (F.substring(stem, -1, 1) == F.substring(stem, -2, 1))
            & scv.endswith("c")
        )

    def cvc(self, cut: int) -> Column:
        stem = self.stem(cut)
        return self.stem_cv(cut).endswith("cvc") & ~F.substring(stem, -1, 1).isin("w", "x", "y")

    def replace(self, cut: int, new: str) -> Column:
        return F.concat(self.stem(cut), F.lit(new))


def _rule_chain(x: _Word, rules, condition) -> Column:
    """Longest matching suffix decides; when its condition fails the word is unchanged."""
    expr = None
    for suffix, new in sorted(rules, key=lambda r: -len(r[0])):
        cut = len(suffix)
        branch = F.when(condition(x, cut, suffix), x.replace(cut, new)).otherwise(x.w)
        expr = (F if expr is None else expr).when(x.ends(suffix), branch)
    return expr.otherwise(x.w)


def _step1a(x: _Word) -> Column:
    return (
        F.when(x.ends("sses"), x.replace(4, "ss"))
        .when(x.ends("ies"), x.replace(3, "i"))
        .when(x.ends("ss"), x.w)
        .when(x.ends("s"), x.stem(1))
        .otherwise(x.w)
    )


def _step1b_strip(x: _Word) -> Column:
    """Returns struct(word, stripped): ``stripped`` marks removal of ed/ing for the tidy-up."""
    return (
        F.when(x.ends("eed"), F.struct(F.when(x.m(3) > 0, x.stem(1)).otherwise(x.w).alias("w"), F.lit(False).alias("s")))
        .when(x.ends("ed") & x.has_vowel(2), F.struct(x.stem(2).alias("w"), F.lit(True).alias("s")))
        .when(x.ends("ing") & x.has_vowel(3), F.struct(x.stem(3).alias("w"), F.lit(True).alias("s")))
        .otherwise(F.struct(x.w.alias("w"), F.lit(False).alias("s")))
    )


def _step1b_tidy(x: _Word) -> Column:
    return (
        F.when(x.ends("at") | x.ends("bl") | x.ends("iz"), F.concat(x.w, F.lit("e")))
        .when(x.double_consonant(0) & ~F.substring(x.w, -1, 1).isin("l", "s", "z"), x.stem(1))
        .when((x.m(0) == 1) & x.cvc(0), F.concat(x.w, F.lit("e")))
        .otherwise(x.w)
    )


def _step1c(x: _Word) -> Column:
    return F.when(x.ends("y") & x.has_vowel(1), x.replace(1, "i")).otherwise(x.w)


def _step4(x: _Word) -> Column:
    def cond(x, cut, suffix):
        ok = x.m(cut) > 1
        if suffix == "ion":
            ok = ok & F.substring(x.stem(cut), -1, 1).isin("s", "t")
        return ok

    return _rule_chain(x, [(s, "") for s in STEP4_SUFFIXES], cond)


def _step5a(x: _Word) -> Column:
    return F.when(
        x.ends("e") & ((x.m(1) > 1) | ((x.m(1) == 1) & ~x.cvc(1))), x.stem(1)
    ).otherwise(x.w)


def _step5b(x: _Word) -> Column:
    return F.when(
        (x.m(0) > 1) & x.double_consonant(0) & x.ends("l"), x.stem(1)
    ).otherwise(x.w)


def _m_positive(x, cut, suffix):
    return x.m(cut) > 0


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a let-binding through a one-element array)."""
    return F.transform(F.array(value), body).getItem(0)


def _step(word: Column, fn) -> Column:
    """Apply one step to ``word`` with its consonant map computed once."""
    return _bind(
        word,
        lambda w: _bind(consonant_map(w), lambda cv: fn(_Word(w, cv))),
    )


def _step1b(x: _Word) -> Column:
    return _bind(
        _step1b_strip(x),
        lambda r: F.when(r.getField("s"), _step(r.getField("w"), _step1b_tidy)).otherwise(r.getField("w")),
    )


_STEPS = [
    _step1a,
    _step1b,
    _step1c,
    lambda x: _rule_chain(x, STEP2_RULES, _m_positive),
    lambda x: _rule_chain(x, STEP3_RULES, _m_positive),
    _step4,
    _step5a,
    _step5b,
]


def porter_stem(word: Column) -> Column:
    """Porter stem of a lower-case word, as one expression of linear size.

    Each step binds its input once, so the expression does not grow when the
    optimizer moves or copies it (for instance into a pushed-down filter).
    """
    stem = word
    for fn in _STEPS:
        stem = _step(stem, fn)
    return F.when(F.length(word) <= 2, word).otherwise(stem)


def with_porter_stem(df: DataFrame, word_col: str, stem_col: str = "stem") -> DataFrame:
    """Add ``stem_col`` holding the Porter stem of ``word_col``; apply it to a distinct vocabulary."""
    return df.withColumn(stem_col, porter_stem(F.col(word_col)))
