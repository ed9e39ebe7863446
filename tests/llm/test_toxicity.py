from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from homeward.llm import passages, queries, toxicity
from homeward.llm.corpus import Corpus
from homeward.llm.descent import minimize_adam, logit, sigmoid
from homeward.llm.text_terms import extract_terms
from homeward.runtime.lineage import literal_table
from tests.comparison import rows_of
from tests.llm.corpora import (
    documents,
    insert_toxic_words,
    make_labelled_corpus,
    edge_case_documents,
    edge_case_texts,
    make_prose,
    with_clashing_columns,
    write_corpus,
)


def occurrences(text):
    """Return a sorted ``(segment, term)`` pair for every term occurrence in the text."""
    return sorted(
        pair
        for batch in extract_terms(pa.array([text], pa.string()))
        for pair in zip(batch.stretch, batch.term)
    )


def reference_windows(text, vocabulary):
    """Return scaled term counts for each window containing a vocabulary term, or one row of zeros if none does."""
    windows = defaultdict(Counter)
    for segment, term in occurrences(text):
        for window in (segment, segment + 1) * (term in vocabulary):
            windows[window][term] += 1
    length_scale = max(1, 2_648 / (len(text.encode()) + 600)) ** 0.75
    return length_scale * np.array(
        [
            [counts[term] for term in vocabulary]
            for counts in windows.values() or [Counter()]
        ]
    )


def reference_fit(toxic_texts, unlabelled_texts, prior, non_negative=True):
    """Return the term weights and bias of a reference fit that spells out the three positive-unlabelled risk terms."""
    term_counts = {
        text: Counter(term for _, term in occurrences(text))
        for text in toxic_texts + unlabelled_texts
    }
    llr_by_term = {}
    for term in sorted({term for text in toxic_texts for term in term_counts[text]}):
        observed, background = (
            sum(min(term_counts[text][term], 3) for text in texts)
            for texts in (toxic_texts, unlabelled_texts)
        )
        expected = (background + 2) * len(toxic_texts) / len(unlabelled_texts)
        if sum(
            term in term_counts[text] for text in toxic_texts
        ) > 1 and prior * observed / expected >= prior + 0.4 * (1 - prior):
            llr_by_term[term] = (
                observed * math.log(observed / expected) - observed + expected
            )
    feature_scale = np.sqrt(
        np.array(list(llr_by_term.values())) / max(llr_by_term.values())
    )
    windows = {
        text: reference_windows(text, llr_by_term) * feature_scale
        for text in term_counts
    }

    def negative_class_risk(texts, params):
        risk, grad = 0, 0
        for text in texts:
            logits = windows[text] @ params[:-1]
            score = sigmoid(logits.max() + params[-1])
            top_window = windows[text][logits > logits.max() - 1e-9].mean(axis=0)
            risk = risk + score
            grad = grad + score * (1 - score) * np.append(top_window, 1)
        return risk / len(texts), grad / len(texts)

    def gradient(params):
        toxic_risk, toxic_grad = negative_class_risk(toxic_texts, params)
        unlabelled_risk, unlabelled_grad = negative_class_risk(unlabelled_texts, params)
        clean_grad = unlabelled_grad - prior * toxic_grad
        penalty = toxicity.RIDGE / len(unlabelled_texts) * params[:-1]
        overfitted = non_negative and unlabelled_risk - prior * toxic_risk < 0
        return (
            -clean_grad if overfitted else clean_grad - prior * toxic_grad
        ) + np.append(penalty, 0)

    fitted = minimize_adam(
        gradient,
        np.append(0 * feature_scale, logit(prior)),
        0.1,
        np.append(0 * feature_scale, -np.inf),
    )
    return dict(zip(llr_by_term, fitted[:-1] * feature_scale)), fitted[-1]


def fit_on_texts(spark, texts, confirmed, prior):
    confirmed_ids = literal_table(
        spark, [(n,) for n in range(confirmed)], "doc_id long"
    )
    return toxicity.fit_toxicity(
        documents(spark, list(enumerate(texts))), confirmed_ids, prior
    )


@pytest.fixture(scope="module")
def model(spark, labelled_dir):
    return queries.fit_toxicity_model(Corpus(spark, labelled_dir))


def test_held_out_documents_are_classified_correctly(spark, labelled_dir):
    scores = rows_of(queries.toxicity_scores(spark, labelled_dir))
    assert [row[:2] for row in scores] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in range(700)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )
    assert (
        np.mean(
            [
                predicted == (doc_id % 9 == 0)
                for doc_id, held_out, _, predicted in scores
                if held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs, labels = make_labelled_corpus(200)
    flipped_labels = [
        (
            n,
            good ^ (zlib.crc32(str(n).encode()) % 5 == 0),
            toxic ^ (zlib.crc32(str(n).encode()) % 4 == 2),
        )
        for n, good, toxic in labels
    ]
    original = Corpus(
        spark, write_corpus(spark, tmp_path / "one", documents=docs, labels=labels)
    )
    relabelled = Corpus(
        spark,
        write_corpus(
            spark, tmp_path / "other", documents=docs[::-1], labels=flipped_labels
        ),
    )
    assert np.array_equal(
        queries.fit_toxicity_model(original).weights,
        queries.fit_toxicity_model(relabelled).weights,
    )
    assert np.array_equal(
        queries.fit_quality_ranker(original).weights,
        queries.fit_quality_ranker(relabelled).weights,
    )


def test_detects_unlabelled_toxic_documents(spark):
    docs = documents(spark, make_labelled_corpus()[0])
    confirmed = literal_table(spark, [(n,) for n in range(0, 700, 27)], "doc_id long")
    fitted = toxicity.fit_toxicity(docs, confirmed, prior=1 / 9, max_unlabelled=600)
    dropped_ids = set(range(700)) - {
        row.doc_id for row in toxicity.drop_toxic(docs, fitted).collect()
    }
    assert len(dropped_ids ^ set(range(0, 700, 9))) <= 4


def test_scores_edge_case_rows_and_keeps_clean_documents(spark, model):
    toxic_rows = [
        (None, insert_toxic_words(make_prose(1), 1).upper()),
        (7, make_prose(2, 60_000) + " (zorkface), blurgh!" * 2),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_documents() + toxic_rows))
    scores = [row[0] for row in docs.select(model.score("text")).collect()]
    assert (
        scores[0] == scores[1]
        and all(0 <= score <= 1 for score in scores)
        and min(scores[-2:]) > 0.9
    )
    clean_df = toxicity.drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and clean_df.count() == len(
        edge_case_documents()
    )


def test_scores_are_zero_without_confirmed_examples(spark):
    docs = documents(spark, make_labelled_corpus(20)[0])
    fitted = toxicity.fit_toxicity(
        docs, literal_table(spark, [(None,), (999,)], "doc_id long"), prior=0.1
    )
    assert rows_of(docs.select(fitted.score("text")).distinct()) == [(0.0,)]


def test_single_confirmed_example_yields_empty_vocabulary(spark):
    docs = documents(spark, make_labelled_corpus(20)[0])
    fitted = toxicity.fit_toxicity(
        docs, literal_table(spark, [(9,)], "doc_id long"), prior=0.1
    )
    assert len(fitted.terms) == 0 and toxicity.drop_toxic(docs, fitted).count() == 20


def test_fit_matches_reference_only_with_non_negative_correction(spark):
    texts = [
        (
            insert_toxic_words(make_prose(n, 150 * (1 + n % 4)), n)
            if n < 16
            else make_prose(n, 150 * (1 + n % 4))
        )
        for n in range(48)
    ]
    fitted = fit_on_texts(spark, texts, confirmed=8, prior=0.4)
    weights, bias = reference_fit(texts[:8], texts, 0.4)
    actual_weights = dict.fromkeys(weights, 0.0) | dict(
        zip(fitted.terms, fitted.weights)
    )
    assert actual_weights == pytest.approx(
        weights, abs=1e-3
    ) and fitted.bias == pytest.approx(bias, abs=1e-3)
    expected_scores = [
        sigmoid(
            (reference_windows(text, weights) @ list(weights.values())).max() + bias
        )
        for text in texts
    ]
    assert fitted.scores(pa.array(texts)) == pytest.approx(expected_scores, abs=1e-3)
    assert actual_weights != pytest.approx(
        reference_fit(texts[:8], texts, 0.4, non_negative=False)[0], abs=0.05
    )


def test_detects_toxic_paragraph_at_any_offset_in_long_text(model):
    clean_text = make_prose(3, 20_000)
    paragraph = insert_toxic_words(make_prose(4, 60), 4)
    texts = [
        f"{clean_text[:offset]} {paragraph} {clean_text[offset:]}"
        for offset in (0, 900, 65_400, len(clean_text))
    ]
    *toxic_scores, clean_score = model.scores(pa.array([*texts, clean_text]))
    assert min(toxic_scores) > 0.5 and clean_score < queries.DECISION_SCORE


def test_all_discriminative_terms_are_used_in_training(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "_minimise_risk", lambda sample, *_: (np.bincount(sample.slot), 0.0)
    )
    insults = " ".join(f"{n}x" for n in range(5_000))
    fitted = fit_on_texts(
        spark, [" ".join([insults] * 3)] * 2 + ["clean"] * 6, confirmed=2, prior=0.25
    )
    assert set(fitted.terms) == {term for _, term in occurrences(insults)}


def test_detects_insults_in_text_without_spaces(spark, model):
    # Random strings of Chinese characters, with two additional characters as a synthetic insult.
    texts = [
        "".join(
            chr(0x4E00 + zlib.crc32(f"{n} {pos}".encode()) % 300) for pos in range(80)
        )
        for n in range(120)
    ]
    texts = [
        text[:n] + "\u9f98\u9f99" + text[n:] if n < 30 else text
        for n, text in enumerate(texts)
    ]
    scores = fit_on_texts(spark, texts, confirmed=15, prior=0.25).scores(
        pa.array(texts)
    )
    assert np.array_equal(scores > 0.5, np.arange(120) < 30)
    assert (
        model.scores(
            pa.array([insert_toxic_words(make_prose(5, 40), 5).replace(" ", "")])
        )[0]
        > 0.5
    )


def test_terms_are_independent_of_passage_size_and_cover_every_byte(monkeypatch):
    texts = [
        *edge_case_texts()[:-2],
        make_prose(1, 3_000).upper(),
        "a" * 8 + "friend" + "z" * 8,
        "a" * 8 + "blurgh" + "z" * 8,
    ]
    expected = list(map(occurrences, texts))
    monkeypatch.setattr(passages, "PASSAGE_BYTES", 100)
    monkeypatch.setattr(passages, "BUNDLE_BYTES", 700)
    assert list(map(occurrences, texts)) == expected and expected[-1] != expected[-2]
