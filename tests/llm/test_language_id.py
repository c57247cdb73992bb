"""Test language identification, including its accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from reeltally.llm import language_id, queries
from reeltally.llm.ftrl import Ftrl, fit_temperature, softmax
from tests.llm.corpus import make_documents_df, read_sample_rows
from tests.support import collect_sorted_rows

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka ta na mi ro", "bb": "sch ung ein ta mi", "cc": "ра но ви ст"}


def generate_text(language, rng, num_words=30):
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["aa"] * 400 + ["bb"] * 200 + ["cc"] * 8
    rows = [
        (n, generate_text(language, rng), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        (-1, None, "aa"),
        (-2, "123", "digits"),
        (-3, "unlabelled"),
        (None, "kata", "aa"),
    ]
    return language_id.train(
        make_documents_df(spark, rows + rows[:5]), max_training_rows=200
    )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=1500)
    features = np.column_stack([labels, rng.integers(3, 500, size=len(labels))])
    examples = [((indices, np.ones(2)), indices[0]) for indices in features]
    weights = Ftrl(l1=1.0).fit(examples, features=500, classes=3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert (
        np.abs(Ftrl(l1=1.0, l2=100.0).fit(examples, 500, 3)).max()
        < np.abs(weights).max()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5000, 4))
    labels = np.array(
        [rng.choice(4, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text("cc", random.Random(0), 500)
    expected = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "_STRETCH", 97)
    assert np.array_equal(language_id.ngram_counts(text), expected)


def test_handles_rare_languages_long_texts_and_edge_case_rows(spark, model):
    rng = random.Random(1)
    rows = [
        (n, generate_text(language, rng), "wrong")
        for n, language in enumerate(SYLLABLES)
    ]
    rows += [
        (3, generate_text("aa", rng, 500) + generate_text("bb", rng, 150_000)),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "12 + 3 €"), (None, rows[1][1].upper()), rows[0]]
    docs = make_documents_df(spark, rows)
    predictions = collect_sorted_rows(language_id.identify_languages(docs, model))
    assert model.languages == ["aa", "bb", "cc"]
    assert [row[1] for row in predictions] == [
        "bb",
        "aa",
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert all(0.65 < row[2] <= 1 for row in predictions[:6]) and not any(
        row[2] for row in predictions[6:]
    )

    filtered_docs = language_id.filter_by_language(docs, model, languages=["aa", "cc"])
    assert filtered_docs.columns == docs.columns and [
        row[0] for row in collect_sorted_rows(filtered_docs)
    ] == [0, 0, 2]


def test_saved_model_round_trips_and_rejects_overwrite(spark, model, tmp_path):
    model_path = str(tmp_path / "languages.npz")
    rng = random.Random(2)
    model.save(spark, model_path)
    loaded = language_id.LanguageClassifier.load(spark, model_path)
    docs = make_documents_df(
        spark, enumerate(generate_text(language, rng, 2) for language in SYLLABLES)
    )
    assert collect_sorted_rows(
        language_id.identify_languages(docs, loaded)
    ) == collect_sorted_rows(language_id.identify_languages(docs, model))
    with pytest.raises(FileExistsError):
        model.save(spark, model_path)


def test_rejects_text_in_unknown_language(spark, model):
    assert language_id.filter_by_language(
        make_documents_df(spark, [(1, "雾山水")]), model
    ).isEmpty()


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(spark, [(1, "word"), (2, "42")])
    model = language_id.train(docs)
    assert collect_sorted_rows(language_id.identify_languages(docs, model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [
        row[0]
        for row in collect_sorted_rows(language_id.filter_by_language(docs, model))
    ] == [1]


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_labels)
    ]
    assert [row[:2] for row in rows] == expected_split
    held_out = [
        (true_labels[doc_id] == lang, score)
        for doc_id, is_held_out, lang, score in rows
        if is_held_out
    ]
    is_correct, scores = np.array(held_out).T
    assert is_correct.mean() > 0.97 and abs(is_correct.mean() - scores.mean()) < 0.05
