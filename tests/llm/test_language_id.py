"""Test the language identification model on held-out texts."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.llm import language_id, queries
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, large_sample_dir):
    return language_id.train(
        queries.read_table(spark, large_sample_dir, "documents").where("doc_id < 7000")
    )


@pytest.fixture(scope="module")
def unseen(large_sample_dir) -> dict[str, list]:
    return pq.read_table(
        f"{large_sample_dir}/documents.parquet", filters=[("doc_id", ">=", 7000)]
    ).to_pydict()


def evaluate_predictions(
    model, texts: list[str], languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    predicted, scores = map(np.asarray, model.predict(pa.array(texts)).flatten())
    return predicted == np.array(languages), scores


def test_model_is_accurate_and_sparse(model, unseen):
    is_correct, _ = evaluate_predictions(model, unseen["text"], unseen["lang"])
    assert is_correct.mean() > 0.995
    num_seen_features = np.sum(model.idf < model.idf.max())
    assert (
        np.count_nonzero(model.weights) < 0.5 * len(model.languages) * num_seen_features
    )


def test_short_text_scores_are_calibrated(model, unseen):
    is_correct, scores = evaluate_predictions(
        model, [text[len(text) // 2 :][:12] for text in unseen["text"]], unseen["lang"]
    )
    assert 0.85 < is_correct.mean() < 1
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.03)
    assert scores[~is_correct].mean() < scores[is_correct].mean() - 0.15


def test_predicts_dominant_language_despite_foreign_quotation(model, unseen):
    quotations = unseen["text"][1:] + unseen["text"][:1]
    pairs = zip(unseen["text"], quotations, strict=True)
    texts = [f"{text} {quotation[: len(text) // 4]}" for text, quotation in pairs]
    assert evaluate_predictions(model, texts, unseen["lang"])[0].mean() > 0.99


def test_document_languages_holds_out_20_percent(spark, sample_dir, sample_documents):
    languages = {row["doc_id"]: row["lang"] for row in sample_documents}
    result = queries.document_languages(spark, sample_dir).toPandas()
    held_out = result[result.held_out]
    assert len(result) == len(languages)
    assert len(held_out) == pytest.approx(len(result) / 5, rel=0.2)
    assert (held_out.doc_id.map(languages) == held_out.lang_pred).mean() > 0.98
    assert result.score.between(0, 1).all()


def test_handles_edge_cases(spark, model, unseen):
    text, language = max(
        zip(unseen["text"], unseen["lang"], strict=True), key=lambda row: len(row[0])
    )
    texts = [None, "", "12 + 3 🙂", "这是中文", text, text, text * 20]
    documents_df = table(spark, [(None, text, "misleading") for text in texts], SCHEMA)
    actual = language_id.identify_language(documents_df, model).collect()
    assert [(row.lang_pred, row.score) for row in actual[:3]] == [("und", 0)] * 3
    assert [row.lang_pred for row in actual[4:]] == [language] * 3
    assert (
        language_id.filter_known_languages(documents_df, model).collect()
        == documents_df.collect()[4:]
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "abc", None), (2, None, "xx")], "und"),
        ([(1, "a", "xx")], "xx"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    documents_df = table(spark, rows, SCHEMA)
    model = language_id.train(documents_df)
    assert len(language_id.identify_language(documents_df, model).collect()) == len(
        rows
    )
    assert model.predict(pa.array(["abc"]))[0]["lang_pred"].as_py() == expected
