"""Language identification: odd rows, and accuracy on documents the model has not seen."""

import os

from marketlens.llm import queries
from marketlens.llm.language import (
    drop_undetermined,
    fit_language_model,
    keep_languages,
    predict_language,
)

# Made-up training texts.
TRAINING = [("en", "the cat and the dog were in the house"), ("de", "der hund und die katze im haus"),
            ("fr", "le chien et le chat sont dans la maison"), (None, "zzz"), ("en", None)]


def test_odd_rows_and_unseen_words(spark):
    train = spark.createDataFrame(TRAINING, "lang string, text string")
    model = fit_language_model(train, min_count=1)
    rows = [(1, "The DOG!"), (2, "Katzen, Hunde"), (3, None), (4, "123 ²³ ?!"), (5, ""),
            (6, "maisons " * 50_000), (7, "дом"), (8, "CO₂")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    got = {r.doc_id: r.p for r in df.select("doc_id", predict_language(df, model).alias("p")).collect()}
    assert {i: p.lang for i, p in got.items() if i < 7} == {
        1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "fr"}
    assert got[8].lang in model.languages  # a letter, though no word of letters only
    assert got[7].lang in model.languages  # letters no language is known for
    assert all(0 <= p.score <= 1 for p in got.values())
    kept = drop_undetermined(df, model)
    assert kept.columns == df.columns and kept.count() == 5
    known = keep_languages(df, model).collect()
    assert {r.doc_id for r in known} >= {1, 2, 6} and not {r.doc_id for r in known} & {3, 4, 5, 7}
    assert {r.score for r in known} == {"clash"}
    assert [r.doc_id for r in keep_languages(df.where("doc_id < 8"), model, ["fr"]).collect()] == [6]


def test_without_training_rows_nothing_is_determined(spark):
    model = fit_language_model(spark.createDataFrame([], "lang string, text string"))
    df = spark.createDataFrame([("word",)], "text string")
    assert df.select(predict_language(df, model)["lang"]).first()[0] == "und"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    langs = {r.doc_id: r.lang for r in queries.read(spark, folder, "documents").collect()}
    rows = [r for r in queries.language(spark, folder).collect() if r.held_out]
    right = [r.lang_pred == langs[r.doc_id] for r in rows if langs[r.doc_id]]
    assert len(right) > 100 and sum(right) / len(right) > 0.95
