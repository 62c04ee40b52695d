"""Operators that judge each document: languages, licences, fingerprints, personal data, scores."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm.fingerprints import document_fingerprints, edited_fingerprints, similar_pairs
from tidemark.llm.language_id import LanguageModel, document_languages, identify_languages, learn_languages, suffix_automaton
from tidemark.llm.license_scan import NOTICES, PHRASES, license_statements
from tidemark.llm.lm_scoring import score_texts, train_network
from tidemark.llm.personal_data import listed, personal_data, sanitized

ODD_TEXTS = [(1, None), (2, ""), (3, "?!"), (4, "word"), (4, "word"), (None, "a b c d e f"), (5, "long " * 30_000)]


def table(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


def extra(df):
    """The same rows with columns whose names the operators use themselves."""
    return df.withColumns({c: F.lit("x") for c in ("row", "id", "n_words", "score", "size", "spans", "lang_pred")})


def test_suffix_automaton_accepts_exactly_the_substrings():
    import numpy as np

    text = random.Random(1).choices([1, 2, 3], k=60)
    moves = suffix_automaton(np.array(text))

    def accepts(word):
        state = 0
        for symbol in word:
            state = moves[state].get(symbol)
            if state is None:
                return False
        return True

    inside = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    assert all(accepts(w) for w in inside)
    for seed in range(300):
        word = tuple(random.Random(seed).choices([1, 2, 3], k=6))
        assert accepts(word) == (word in inside)


def test_held_out_language_accuracy(spark, tables):
    labels = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, tables).where("held_out").join(labels, "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 0.98 * held_out.count()


def test_languages_of_odd_texts(spark):
    model = LanguageModel.of({"a": "lorem ipsum dolor " * 50, "b": "zwyx qvut kjhg " * 50})
    rows = identify_languages(extra(table(spark, [*ODD_TEXTS, (9, "IPSUM dolor")])), model).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in rows}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[9][0] == "a"
    nothing = learn_languages(table(spark, [(1, "x", None)], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in identify_languages(table(spark, ODD_TEXTS), nothing).collect()} == {"und"}


def test_copies_do_not_fill_the_sample_of_a_language(spark):
    texts = ["a" * size for size in range(1, 21)]
    model = learn_languages(table(spark, [(text, "a") for text in texts * 30], "text string, lang string"), sample_documents=20)
    assert model.bits[0] == pytest.approx(math.log2(len("\n".join(texts)) + 2))


def test_licence_phrases_match_a_plain_scan(spark):
    texts = [
        "Under the MIT license. under-the mit LICENSE", "apache license version 2 apache license, version 2.0",
        "cc by nc cc by", "under the the mit license", "GNU General Public License, version 3",
        "You may not use this file except in strict compliance with the License. You may obtain a copy of the License at x",
        None, "", "cc by nc " * 5000,
    ]
    found = {r["doc_id"]: r for r in license_statements(extra(table(spark, list(enumerate(texts))))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert row["first_word"] == min((at for at, _ in places), default=None)
        assert row["last_word"] == max((at for at, _ in places), default=None)
    assert found[4]["labels"] == "gpl-3" and found[5]["labels"] == "apache-2" and found[3]["labels"] == ""
    assert license_statements(table(spark, [])).count() == 0


def test_licence_notices_need_their_own_words_in_order(spark):
    grant = next(notice for notice, label in NOTICES.items() if label == "bsd").split()
    texts = {
        "Creative Commons Attribution. Creative Commons Attribution 4.0": "",
        "license version 2, license version 2, license version 2": "",
        "mozilla public license version 3 public license version 2": "",
        "mozilla public license version 3, mozilla public license version 2": "mpl-2",
        " ".join(grant[:8] * 6): "",
        " ".join(grant[16:] + grant[8:16] + grant[:8]): "",
        " ".join(grant[:9] + ["duly"] + grant[9:]): "bsd",
        " ".join(grant[:5] + grant): "bsd",
    }
    found = {r["doc_id"]: r for r in license_statements(table(spark, list(enumerate(texts)))).collect()}
    assert [found[i]["labels"] for i in range(len(texts))] == list(texts.values())
    assert found[7]["score"] == 1


def test_edited_fingerprints_match_plain_python(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    texts = sorted(((r["doc_id"], r["text"] or "") for r in rows), reverse=True)
    want = {}
    for i, (doc_id, text) in enumerate(texts):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + texts[(i + 1) % len(texts)][1][:cut]
        want[doc_id] = hashlib.sha256(edited.encode()).hexdigest()
    found = document_fingerprints(spark, tables).collect()
    assert {r["doc_id"]: r["edited_sha256"] for r in found} == want
    prints = {}
    for r in found:
        assert prints.setdefault(dict(texts)[r["doc_id"]], r["fingerprint"]) == r["fingerprint"]
    assert sum(r["near_edited"] for r in found) > 10 * sum(r["near_next"] for r in found)


def test_fingerprints_of_odd_texts(spark):
    found = edited_fingerprints(extra(table(spark, ODD_TEXTS))).collect()
    assert len(found) == len(ODD_TEXTS)
    assert edited_fingerprints(table(spark, [(7, "abcdef")])).first()["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest()
    assert edited_fingerprints(table(spark, [])).count() == 0


def test_similar_pairs_are_verified(spark):
    words = [f"w{i}" for i in range(200)]
    near = [*words[:100], "other", *words[101:]]
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(reversed(words))), (4, None)]
    pairs = similar_pairs(table(spark, rows)).collect()
    assert [(r["a"], r["b"]) for r in pairs] == [(1, 2)]
    assert pairs[0]["similarity"] == pytest.approx(191 / 201)


def test_similar_texts_are_found_behind_others_of_their_family(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(80):
        changed = pick.sample(range(200), 10)
        rows.append((i, " ".join(f"own{i}" if at in changed else word for at, word in enumerate(words))))
    rows += [(100, " ".join(words)), (101, " ".join([*words[:-1], "end"]))]
    assert [(r["a"], r["b"]) for r in similar_pairs(table(spark, rows)).collect()] == [(100, 101)]


# The addresses and numbers below are made up for these tests.
PERSONAL = [
    "a@b.c_x@d.e f@g @x.y a..b@c-d.e.f", "1.2.3.4.5.6.7.8 300.1.2.3.4 007.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 é 4111111111111111", "+1 (999) 555-0100 +12 ü +49 30 1234567.. +1 2",
    "x" * 100_000, "1 " * 50_000, "x@" * 20_000, None, "",
]


def plain_spans(text: str) -> str:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def accepted(kind, value):
        digits = [int(c) for c in value if c.isdigit()] if kind != "email" else []
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {
            "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15,
        }[kind]

    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text) if accepted(k, m[0]))


def test_personal_data_patterns_match_plain_expressions(spark):
    texts = [t for t in PERSONAL if not t or "x@x@" not in t]
    found = personal_data(extra(table(spark, list(enumerate(texts))))).select("doc_id", listed(F.col("spans")).alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in found} == {i: plain_spans(t or "") for i, t in enumerate(texts)}


def test_terms_that_disclose_a_value_are_removed(spark):
    rows = [(i, f"number {i} contact Zorblax at zorb@x.example today") for i in range(5)]
    rows += [(i, f"contact number {i} at noon today") for i in range(10, 40)]
    found = personal_data(table(spark, rows)).select("doc_id", sanitized(F.col("text"), F.col("spans")).alias("text")).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert texts[3] == "number 3 contact [TERM] at [EMAIL] today"
    assert texts[12] == "contact number 12 at noon today"


def test_natural_order_scores_better_than_shuffled(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    network = train_network(docs)
    rows = docs.where("length(text) > 1000").collect()
    shuffle = random.Random(5)
    mixed = [(r["doc_id"], " ".join(shuffle.sample(words := r["text"].split(), len(words)))) for r in rows]
    before = {r["doc_id"]: r["per_word"] for r in score_texts(docs, network).collect()}
    after = score_texts(table(spark, mixed), network).collect()
    assert sum(before[r["doc_id"]] > r["per_word"] for r in after) > 0.85 * len(after)
    odd = {r["doc_id"]: r for r in score_texts(extra(table(spark, ODD_TEXTS)), network).collect()}
    assert (odd[1]["n_words"], odd[1]["log_likelihood"], odd[1]["per_word"]) == (0, 0.0, None)
    assert score_texts(table(spark, []), train_network(table(spark, []))).count() == 0


def test_rare_words_score_better_than_unseen_ones(spark):
    pick = random.Random(3)
    words = [f"word{i}" for i in range(3000)]
    network = train_network(table(spark, [(i, " ".join(pick.sample(words, 3000))) for i in range(5)]))
    texts = [(1, " ".join(words[:300])), (2, " ".join(f"unseen{i}" for i in range(300)))]
    found = {r["doc_id"]: r["per_word"] for r in score_texts(table(spark, texts), network).collect()}
    assert found[1] > found[2] + 1


def test_copies_are_paired_with_the_first_of_their_text(spark):
    words = [f"w{i}" for i in range(200)]
    text, near = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(4, text), (2, text), (9, near), (7, near), (5, ""), (6, ""), (None, text), (3, None), (2, text)]
    pairs = {(r["a"], r["b"]): round(r["similarity"], 3) for r in similar_pairs(extra(table(spark, rows))).collect()}
    assert pairs == {(2, 4): 1.0, (7, 9): 1.0, (2, 7): round(195 / 197, 3)}
    assert similar_pairs(table(spark, [])).count() == 0
