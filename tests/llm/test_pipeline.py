"""The corpus pipeline on small tables. All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"ar": "ابتجدرسعفقكلمنهوي", "en": "etaoinshrdlu", "zh": "的一是不了人我在有他这中大来上"}


def texts(draw, name):
    words = ["".join(draw.choices(LETTERS[name], k=draw.randint(2, 6))) for _ in range(60)]
    return [" ".join(draw.choices(words, k=60)) for _ in range(40)]


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", "what river runs through the old stone bridge near that market")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id for r in corpus_pipeline.run(spark, str(folder)).select("doc_id").distinct().collect()}


@pytest.mark.parametrize("labelled", [True, False])
def test_clean_documents_of_every_script_stay(spark, tmp_path, labelled):
    draw = random.Random(3)
    rows = [(k, text, name if labelled and k % 7 else None, "web", len(text)) for k, (name, text) in enumerate((n, t) for n in LETTERS for t in texts(draw, n))]
    odd = [(900, None, "en", None, None), (901, "", None, "web", 0), (902, "12 34 " * 30, "en", "web", 5), (903, rows[0][1], None, "web", 1)]
    kept = run(spark, tmp_path, rows + odd)
    assert kept <= set(range(len(rows)))
    assert len(kept) >= 0.98 * len(rows)


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, []) == set()
