from __future__ import annotations

import os

import pytest

from tests.llm.corpora import make_labelled_corpus, write_corpus


@pytest.fixture(scope="session")
def labelled_dir(spark, tmp_path_factory):
    """Write a 700-document corpus with labels for the first 500, plus null, orphaned and duplicate label rows."""
    docs, labels = make_labelled_corpus()
    invalid_labels = [(None, 1, 1), (3, None, None), (123_456, 0, 0), labels[8]]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("labelled"),
        documents=docs,
        labels=labels[:500] + invalid_labels,
    )


@pytest.fixture(scope="session")
def tokenizer_files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
