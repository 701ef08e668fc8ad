import random
import unicodedata

import pytest

from bedledger.llm import language
from bedledger.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from bedledger.llm.queries import language_predictions, read_documents
from tests.llm.corpus import (
    SYLLABLES,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        document(n, generate_text(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [document(500 + n, "кто там " * (n + 1), "made-up") for n in range(5)]
    docs = make_documents_df(spark, rows + make_edge_case_documents(), clashing=True)
    return fit_language_model(docs, texts_per_language=30)


def test_model_groups_languages_by_family_with_pairwise_classifiers(model):
    assert model.families.sides == [("de", "en", "nl"), ("es", "fr"), ("made-up",)]
    assert [
        classifier.weights.shape[1] for classifier in (model.families, *model.within)
    ] == [3, 3, 1, 0]


def test_identifies_short_unseen_texts(model):
    rng = random.Random(3)
    samples = [(generate_text(rng, 6, lang), lang) for lang in [*SYLLABLES] * 60]
    assert sum(
        model.predict(text.upper())[0] == lang for text, lang in samples
    ) >= 0.98 * len(samples)


def test_prediction_uses_full_text(model):
    rng = random.Random(4)
    assert (
        model.predict(
            f"{generate_text(rng, 2000, 'en')} {generate_text(rng, 40_000, 'fr')}"
        )[0]
        == "fr"
    )


@pytest.mark.parametrize("step", [1, 2, 7])
def test_chunk_size_does_not_affect_scores(model, monkeypatch, step):
    texts = ["ß", "the, ... 12  sch ß!", generate_text(random.Random(6), 30, "nl")]
    expected = list(map(model.predict, texts))
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", step)
    assert list(map(model.predict, texts)) == expected


def test_prediction_is_invariant_to_unicode_normalization(model):
    text = generate_text(random.Random(7), 5, "fr")
    assert model.predict(unicodedata.normalize("NFD", text)) == model.predict(text)


def test_distinguishes_related_languages_that_differ_only_in_vowel_signs(spark):
    rng = random.Random(8)
    vowel_signs = {"hi": "\u093e\u093f", "mr": "\u0941\u0947"}

    def make_text(lang: str) -> str:
        return " ".join(
            rng.choice("कगतनमरस") + rng.choice(vowel_signs[lang]) for _ in range(30)
        )

    rows = [
        document(n, make_text(lang), lang) for n, lang in enumerate([*vowel_signs] * 15)
    ]
    fitted_model = fit_language_model(make_documents_df(spark, rows))
    assert all(
        fitted_model.predict(make_text(lang))[0] == lang for lang in [*vowel_signs] * 20
    )


def test_feature_hashing_keeps_model_within_size_limit(spark):
    rng, max_bytes = random.Random(9), 100_000
    rows = [
        document(n, generate_text(rng, 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    fitted_model = fit_language_model(
        make_documents_df(spark, rows), max_model_bytes=max_bytes
    )
    assert (
        max_bytes / 2
        < sum(
            classifier.weights.nbytes
            for classifier in (fitted_model.families, *fitted_model.within)
        )
        <= max_bytes
    )
    assert all(
        fitted_model.predict(generate_text(rng, 30, lang))[0] == lang
        for lang in [*SYLLABLES] * 20
    )


def test_too_many_labels_raises_before_fitting(spark):
    rows = [document(n, "the thing", f"label {n}") for n in range(200)]
    with pytest.raises(ValueError, match="19900 machines don't fit"):
        fit_language_model(make_documents_df(spark, rows))


def test_predicts_every_row_and_marks_texts_without_letters_undetermined(spark, model):
    rows = [
        *make_edge_case_documents(),
        document(1, "12 + 3 = 15 \U0001f600"),
        document(2, "\u0345"),
    ]
    predictions = identify_languages(
        make_documents_df(spark, rows, clashing=True), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages() if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_filters_out_unknown_scripts_and_unrequested_languages(spark, model):
    rng = random.Random(5)
    texts = [
        generate_text(rng, 30, "de"),
        generate_text(rng, 30, "es"),
        "这是一个编造的句子",
        "",
        None,
    ]
    docs = make_documents_df(
        spark, [document(n, text, None) for n, text in enumerate(texts)], True
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, model, wanted=["es"]).collect()
    ] == [1]


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("en", ("en", 1))])
def test_handles_corpus_with_zero_or_one_language(spark, lang, expected):
    docs = make_documents_df(
        spark, [document(1, "the thing", lang), document(2, "42", "fr")]
    )
    fitted_model = fit_language_model(docs)
    assert fitted_model.predict("anything") == expected
    assert [row.doc_id for row in filter_by_language(docs, fitted_model).collect()] == [
        1
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    predictions_df = language_predictions(spark, sample_folder).filter("held_out")
    labeled_df = predictions_df.join(read_documents(spark, sample_folder), "doc_id")
    row_count, accuracy = labeled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert row_count > 250 and accuracy >= 0.98
