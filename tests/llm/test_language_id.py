"""Language identification: accuracy on texts it was not learned from, and odd inputs."""

import random

import numpy as np

from tessera.llm import language_id

ROWS = "doc_id long, text string, lang string, score string, row int, slots int"
# Invented languages: words from a few syllables each, some of them shared.
SYLLABLES = {"aa": ["ka", "to", "mi", "ré"], "bb": ["ka", "shu", "lo", "ünd"], "cc": ["мо", "то", "ка", "ли"]}


def write(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(3)
    rows = [(i, write(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(rng.choices(["aa", "bb", "cc"], [90, 9, 1], k=1500))]
    rows += [(2000 + i, write(rng, lang, 2000), lang) for i, lang in enumerate(SYLLABLES)]
    table = spark.createDataFrame([(*r, "x", 1, None) for r in rows], ROWS).repartition(3)
    model = language_id.train_languages(table.where("doc_id % 2 = 0"), max_rows=300)
    assert model.languages == ["aa", "bb", "cc"]
    found = language_id.predict_languages(table.where("doc_id % 2 = 1"), model).select("row.lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(1 / 3 <= r.score <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.9


def test_document_frequencies_cover_every_row(spark):
    texts = ["ab", "AB!", "b", None, "", "7", "ab ab"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    idf = language_id.slot_idf(table, "text")
    held = np.zeros(language_id.SLOTS)
    for t in texts:
        held[list(set(language_id.ngram_slots(t).tolist()))] += 1
    assert np.allclose(idf, np.log((1 + len(texts)) / (1 + held)) + 1)


def test_texts_without_letters_and_odd_tables(spark):
    rows = [(1, "ab cd", "x"), (1, "ab cd", "x"), (None, "ab", "x"), (2, None, "y"), (3, "ab", None), (4, "12 !? \n", "y"), (5, "ef gh", "y")]
    table = spark.createDataFrame([(*r, None, 1, 2) for r in rows], ROWS)
    found = {(r.row.text, r.lang_pred, r.score > 0) for r in
             language_id.predict_languages(table, language_id.train_languages(table)).collect()}
    assert found == {("ab cd", "x", True), ("ab", "x", True), (None, "und", False), ("12 !? \n", "und", False), ("ef gh", "y", True)}
    unnamed = language_id.train_languages(table.where("lang is null"))
    assert {r.lang_pred for r in language_id.predict_languages(table, unnamed).collect()} == {"und"}
    assert language_id.predict_languages(table.where("false"), unnamed).isEmpty()
