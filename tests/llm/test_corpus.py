"""Corpus operators against plain versions of themselves, on made-up texts that include odd rows."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from postlens.llm import decontamination, language, licenses, near_duplicates, packing, passages, quality, selection, toxicity
from postlens.llm.components import connected_components
from postlens.llm.similarity import similar_groups
from postlens.llm.wordhash import chunks

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def _text(seed, words=80, alphabet="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Originals, exact and near copies, a pasted passage, a repeated line, a long text, and nulls in every column."""
    base, passage, line = _text(1, 200), _text(2, 60), _text(3, 12)
    words = base.split()
    rows = [(i, _text(100 + i)) for i in range(30)]
    rows += [(30, base), (31, base), (32, " ".join(words[:100] + ["changed"] + words[101:])), (33, " ".join(words[:100]))]
    rows += [(34, f"{_text(4, 30)} {passage} {_text(5, 30)}"), (35, f"{_text(6, 41)} {passage} {_text(7, 20)}")]
    rows += [(36, f"{_text(8, 30)}\n{line}"), (37, f"{line}\n{_text(9, 30)}\n{line}"), (38, None), (39, ""), (40, " \n "), (41, "one two")]
    rows += [(42, _text(10, 30_000))]
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else "s", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200), (101, 100)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 140), 100)


def test_near_duplicates(docs, nothing):
    rows = near_duplicates.near_duplicates(docs, 85).collect()
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^ \t-\r]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in sets.items()}
    assert {r.doc_id: r.component_id for r in rows if r.component_id != r.doc_id} == {31: 30, 32: 30}
    assert near_duplicates.near_duplicates(nothing, 85).count() == 0


def test_corpus_keeps_no_near_copies_from_80_percent_on(spark):
    """Three changed words of 148 leave 129 of 159 shingles in common, 81 percent."""
    words = _text(20, 148).split()
    copy = [f"changed{i}" if i in (30, 70, 110) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, _text(21))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
    assert all(r.kept for r in near_duplicates.near_duplicates(docs, 85).collect())


def test_repeated_passages(docs, nothing):
    rows = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_key) for r in rows if r.removed} == {(31, 30), (32, 30), (33, 30), (35, 34), (37, 36)}
    assert passages.repeated_passages(nothing).count() == 0


def test_edited_paragraphs_of_any_length_are_linked(spark):
    """Pairs with one changed word in each 60, the first word among them, and exact copies of 1 to 20 words."""
    rng, pairs = random.Random(8), []
    for n in range(60, 200, 2):
        words = _text(1000 + n, n).split()
        changed = {0} if n % 4 else set(rng.sample(range(n), n // 60))
        pairs.append((" ".join(words), " ".join("changed" if i in changed else w for i, w in enumerate(words))))
    pairs += [(_text(2000 + n, n), _text(2000 + n, n).upper()) for n in range(1, 21)]
    texts = [(2 * i + k, f"{_text(3000 + 2 * i + k, 9)}\n{pair[k]}") for i, pair in enumerate(pairs) for k in (0, 1)]
    rows = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    rows = [r for r in rows if r.first_key != r.doc_id and r.start == 9 and r.words == len(texts[r.doc_id][1].split()) - 9]
    assert all(r.removed == (r.words >= 5) for r in rows)
    found = {(r.first_key, r.doc_id) for r in rows}
    assert found <= {(2 * i, 2 * i + 1) for i in range(len(pairs))}
    assert len(found) >= 0.95 * len(pairs) and found >= {(2 * i, 2 * i + 1) for i in range(70, 90)}


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_of_equal_passages_one_is_compared(spark, monkeypatch, broadcast):
    """Many copies of a text of five paragraphs, and one copy with a changed word in each; one key has two texts."""
    monkeypatch.setattr(passages, "BROADCAST_ROWS", broadcast, raising=False)
    sketched, sketches = [], passages._sketches
    monkeypatch.setattr(passages, "_sketches", lambda docs: sketched.append(docs.selectExpr("sum(size(spans))").first()[0]) or sketches(docs))
    words = [_text(70 + k, 70).split() for k in range(5)]
    text, edited = ("\n".join(" ".join(w[:60] + end + w[61:]) for w in words) for end in ([w] for w in ("same", "changed")))
    docs = spark.createDataFrame([(k, text) for k in range(40)] + [(40, edited), (40, "two words"), (None, text)], "doc_id long, text string")
    rows = [r for r in passages.repeated_passages(docs).collect() if r.words == 70]
    assert {(r.doc_id, r.start, r.first_key, r.first_start) for r in rows} == {(k, 70 * i, 0, 70 * i) for k in range(41) for i in range(5)}
    assert sum(sketched) < 60


def test_sets_are_not_compared_where_too_little_is_left(spark):
    sets = spark.createDataFrame([(1, list(range(10))), (2, list(range(10)))], "id long, members array<long>")
    linked = lambda left: similar_groups(sets.selectExpr("9L AS bucket", "id", f"{left} AS left"), sets, 80).count()
    assert linked(10) == 2 and linked(1) == 0


def test_contamination_equals_word_by_word_search(spark, docs, nothing):
    texts = {r.doc_id: r.text for r in docs.collect()}
    long, short = " ".join(texts[3].split()[10:35]), " ".join(texts[4].split()[5:9])
    items = [("a", long.upper()), ("b", short), ("b", short), ("c", None), ("d", " -- "), ("e", _text(77, 40))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert {k: (r.n_hit, r["items"]) for k, r in found.items() if r.contaminated} == {3: (25, ["a"]), 4: (4, ["b"])}
    assert found[38].n_words == 0 and found[41].n_words == 2 and len(found) == len(texts)
    assert decontamination.find_contamination(nothing, benchmark).count() == 0


def test_packing_is_an_exact_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = docs.union(docs.where("doc_id = 41").selectExpr("43L", "'<|endoftext|>a b<|endoftext|><|endoftext|> c'", "lang", "source", "score"))
    rows = packing.pack_documents(docs, path).collect()
    pieces, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(pieces.setdefault(r.doc_id, b"")) and r.length * 4 == len(r.ids)
        pieces[r.doc_id] += bytes(r.ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert pieces[r.doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(nothing, path).count() == 0


def test_tokenizing_a_long_column_takes_little_memory():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array([" ".join(random.Random(k).choices(_text(90, 2000).split(), k=20_000)) for k in range(100)])
    tracemalloc.start()
    for part in chunks(texts, packing.RUN_BYTES):
        tokenizer(texts[part])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 10 << 20 and peak < 80 << 20


def test_words_are_tokenized_as_in_their_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, by_word, rng = Tokenizer.from_file(path), packing.WordTokenizer(path), random.Random(0)
    signs = [" ", " ", "\n", "\t", "a", "B", "é", "あ", "'s", ".", "12", "\r", "\x85", "😀", "　", "\xa0", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(500)]
    ids, offsets, _ = by_word(pa.array(texts))
    for text, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[a : b - 1].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_text_statistics_equal_plain_counts():
    texts = ["a b c\na b c\n\n x", " ".join("abcdefgh") + " é#$ " + " ".join("abcdefgh"), None, "", "Öl & <b>|", "q " * 40]
    got = list(zip(*[v.tolist() for v in quality.text_statistics(pa.array(texts))]))
    for text, row in zip(texts, got):
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 8)}
        full = [x for x in text.split("\n") if x.strip()]
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert row == (len(words), sum(map(len, words)), symbols, sum("A" <= c <= "Z" for c in text), len(full) - len(set(full)), len(repeated))


def test_quality_rejects_outliers_only(spark, nothing):
    rows = [(i, _text(i, 60), "xx", "s", None) for i in range(300)] + [(900 + i, _text(i, 60).replace(" ", "%%% "), "xx", "s", None) for i in range(9)]
    rows += [(990, None, None, None, None), (991, "short", "xx", "s", None)]
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k for k, kept in got.items() if not kept} == {*range(900, 909), 990, 991}
    assert quality.judge_quality(nothing).count() == 0


def test_languages_alone_and_mixed(spark, nothing):
    one, two = "abcdefgh", "mnopqrst"
    known = [(i, _text(i, 100, one if i % 2 else two), "one" if i % 2 else "two", "s", None) for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(known, SCHEMA))
    new = [(1, _text(501, 50, one)), (2, _text(502, 50, two)), (3, _text(503, 60, one) + " " + _text(504, 40, two)), (4, None), (5, ""), (6, "12 !")]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [got[k].lang_pred for k in range(1, 7)] == ["one", "two", "one", "und", "und", "und"]
    assert got[3].languages == ["one", "two"] and 0.5 < got[3].score < 0.7
    assert language.identify_languages(nothing, model).count() == 0
    with pytest.raises(ValueError):
        language.fit_languages(nothing)


def test_toxicity_on_held_out_texts(spark, nothing):
    # Made-up texts: the word "zzbad" stands for an insult.
    rows = [(i, _text(i, 40) + (" zzbad" if i % 3 == 0 else ""), i % 3 == 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows if i < 400], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(got[i] == int(bad) for i, _, bad in rows if i >= 400) >= 190
    empty = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert empty[0].score == empty[1].score < toxicity.TOXIC_SCORE
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_selection_prefers_what_resembles_the_target(spark, nothing):
    rows = [(i, _text(i, 60, "abcd" if i % 2 else "wxyz"), bool(i % 2)) for i in range(80)] + [(80, None, None), (81, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    models = selection.fit_character_models(docs, "good")
    got = {r.doc_id: r.score for r in selection.score_against_target(docs, models).collect()}
    assert all((got[i] < 0) == bool(i % 2) for i in range(80)) and got[80] is None and got[81] is None
    assert selection.score_against_target(nothing, models).count() == 0


@pytest.mark.parametrize("common", [0, 300, 1 << 20])
def test_character_losses_equal_plain_counts(spark, monkeypatch, common):
    """Letters of many scripts, so that there are many n-grams; some texts are new to the models."""
    monkeypatch.setattr(selection, "COMMON_GRAMS", common)
    signs = "".join(map(chr, [*range(97, 123), *range(0x3B1, 0x3C9), *range(0x4E00, 0x4F00)]))
    texts = [_text(i, 30, signs) for i in range(40)]
    docs = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)], "doc_id long, text string, good boolean")
    models = selection.fit_character_models(docs.where("doc_id < 30"), "good")
    got = {r.doc_id: r for r in selection.score_against_target(docs, models).collect()}
    padded = [b"\n" * 4 + t.encode() for t in texts]
    for column, step in [("target_loss", 4), ("background_loss", 1)]:
        counts = Counter()
        for t in padded[:30:step]:
            counts.update(t[i + 1 - n : i + 1] for i in range(len(t)) for n in range(1, 5) if n <= i + 1)
        total = sum(n for gram, n in counts.items() if len(gram) == 1)
        for doc_id, t in enumerate(padded):
            bits = 0
            for i in range(4, len(t)):
                p = 1 / 256
                for n in range(1, 5):
                    seen, before = counts[t[i + 1 - n : i + 1]], counts[t[i + 1 - n : i]] if n > 1 else total
                    p = (seen + 8 * p) / (max(before, seen) + 8)
                bits -= math.log2(p)
            assert got[doc_id][column] == pytest.approx(bits / (len(t) - 4), rel=1e-6)


def test_licenses_pass_down_folders(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "import os"), ("a/b/LICENSE.txt", "nothing telling")]
    rows += [("a/y.py", "# Licensed under the Apache License, Version 2.0\nimport os"), ("z.py", None), (None, ""), ("ab/q.py", "x")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.license, r.license_folder) for r in licenses.resolve_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "a/b/LICENSE.txt": ("MIT", "a"),
        "a/y.py": ("Apache-2.0", None), "z.py": (None, None), None: (None, None), "ab/q.py": (None, None),
    }
    assert licenses.resolve_licenses(files.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_groups_equal_a_comparison_of_all_pairs(spark, percent):
    """One bucket of sets that drift away from a common original, so that many are close to others but not to it."""
    rng = random.Random(percent)
    original = [rng.getrandbits(62) for _ in range(60)]
    extra = [rng.getrandbits(62) for _ in range(12)]
    sets = {i: set(rng.sample(original, rng.randint(48, 60)) + rng.sample(extra, rng.randint(0, 8))) for i in range(60)}
    linked = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            near = [b for b in sets if len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * percent]
            linked[a] = min(linked[b] for b in near)
    rows = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, members array<long>")
    found = similar_groups(rows.selectExpr("0L AS bucket", "id"), rows, percent)
    assert linked == {i: i for i in sets} | dict(tuple(r) for r in found.collect())
