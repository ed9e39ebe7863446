from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from homeward.llm import corpus, pieces, queries
from homeward.llm.passages import utf8
from homeward.runtime.lineage import save_table
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    documents,
    insert_toxic_words,
    make_junk_text,
    make_labelled_corpus,
    edge_case_documents,
    make_prose,
    with_clashing_columns,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("tokenizer_files")

JUNK = (1, make_junk_text(0), "en", "site1", 0)
TOXIC = (2, insert_toxic_words(make_prose(2), 2), "en", "site1", 0)
EDGE_CASE_ROWS = [*edge_case_documents(), JUNK, TOXIC]


@pytest.fixture
def kept_by(spark, labelled_dir, tmp_path):
    """Return a function that runs a stage on the edge-case rows, asserts the schema is unchanged and returns the output rows."""

    def run_stage(stage):
        docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
        result_df = save_table(stage(spark, docs, labelled_dir), str(tmp_path / "kept"))
        assert result_df.dtypes == docs.dtypes
        return rows_of(result_df.select(docs.columns[:5]))

    return run_stage


def test_encodes_only_clean_deduplicated_documents_with_mix_positions(
    spark, tmp_path, monkeypatch
):
    mixes = []
    original_training_mix = queries.training_mix
    monkeypatch.setattr(
        queries,
        "training_mix",
        lambda docs: mixes.append(original_training_mix(docs)) or mixes[0],
    )
    docs, labels = make_labelled_corpus()
    duplicates = [
        (1000 + doc_id, text.replace(" ", "  ", 1), *rest)
        for doc_id, text, *rest in docs[:100]
    ]
    actual = rows_of(
        corpus_pipeline.run(
            spark,
            write_corpus(spark, tmp_path, documents=docs + duplicates, labels=labels),
        )
    )
    id_counts = Counter(row[0] for row in actual)
    clean_ids = {
        doc_id for doc_id, is_good, is_toxic in labels if is_good and not is_toxic
    }
    assert len(id_counts.keys() - clean_ids) <= 3 and len(id_counts) > 0.85 * len(
        clean_ids
    )
    assert set(id_counts.values()) == {1, 2} and len(actual) == pytest.approx(
        1.5 * len(clean_ids), rel=0.05
    )
    reference = SentencePieceProcessor(model_proto=pieces.read_model())
    text_by_id = {doc_id: text for doc_id, text, *_ in docs + duplicates}
    assert all(
        reference.decode(ids) == text_by_id[doc_id] for doc_id, ids, *_ in actual
    )
    assert sorted((row[-1], row[0]) for row in actual) == rows_of(
        mixes[0].schedule.select("position", "row.doc_id")
    )


def test_quality_filter_keeps_edge_case_prose_and_drops_junk(kept_by):
    kept_rows = kept_by(corpus_pipeline.keep_good_quality)
    prose_rows = [row for row in EDGE_CASE_ROWS if ". " in (row[1] or "")]
    assert (
        Counter(prose_rows) - Counter([JUNK])
        <= Counter(kept_rows)
        <= Counter(EDGE_CASE_ROWS) - Counter([JUNK])
    )
    assert sum(not row[1] for row in kept_rows) in (0, 3)


def test_toxicity_filter_drops_only_the_toxic_row(kept_by):
    assert kept_by(corpus_pipeline.drop_toxic) == sort_rows(EDGE_CASE_ROWS[:-1])


def test_deduplicates_blank_and_repeated_rows(kept_by):
    assert kept_by(corpus_pipeline.drop_near_duplicates) == sort_rows(
        {row for row in EDGE_CASE_ROWS if (row[1] or "").strip() or row[0] == 9000}
    )


def test_mix_matches_planned_repeat_counts_for_edge_cases(spark, kept_by):
    usage = rows_of(
        queries.training_mix(documents(spark, EDGE_CASE_ROWS))
        .usage()
        .select("doc_id", "source", "repeats")
    )
    mixed_rows = kept_by(corpus_pipeline.mix_sources)
    assert set(mixed_rows) <= set(EDGE_CASE_ROWS) and 9100 in {
        row[0] for row in mixed_rows
    }
    assert Counter((row[0], row[3]) for row in mixed_rows) == Counter(
        row[:2] for row in usage for _ in range(row[2])
    )


def test_encodes_edge_case_rows_in_input_order(spark, salted, labelled_dir):
    rows = EDGE_CASE_ROWS + [JUNK] * 20
    reference = SentencePieceProcessor(model_proto=pieces.read_model())
    tokens_df = corpus_pipeline.encode_pieces(
        spark, with_clashing_columns(documents(spark, rows)), labelled_dir
    )
    expected = [
        (position, row[0], None if row[1] is None else reference.encode(row[1]))
        for position, row in enumerate(rows, 1)
    ]
    assert rows_of(tokens_df.select("position", "doc_id", "ids")) == expected


@pytest.mark.parametrize("split_bytes", [0, 1 << 30])
def test_duplicates_are_encoded_once_and_keep_positions_at_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    encoded_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        pieces, "utf8", lambda texts: encoded_count.add(len(texts)) or utf8(texts)
    )
    monkeypatch.setattr(corpus, "MIN_SPLIT_BYTES", split_bytes)
    rows = [(n * 7 % 100, make_prose(n * 7 % 100, 20)) for n in range(160)]
    for file_index, (start, end) in enumerate([(0, 10), (10, 120), (120, 160)]):
        pq.write_table(
            documents(spark, rows[start:end]).toArrow(),
            tmp_path / f"part-{file_index}.parquet",
            25,
        )
    tokens_df = corpus_pipeline.encode_pieces(
        spark, corpus.read_texts(spark, str(tmp_path)), str(tmp_path)
    )
    assert sorted((row[-1], row[0]) for row in rows_of(tokens_df)) == [
        (position, row[0]) for position, row in enumerate(rows, 1)
    ]
    assert encoded_count.value == 100


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_corpus(spark, tmp_path))) == []
