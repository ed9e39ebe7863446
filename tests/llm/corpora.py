"""Small test corpora. All words, toxic terms and addresses in them are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from homeward.llm import corpus
from homeward.runtime.lineage import literal_table

SYLLABLES = "ba de fi go hu ja ke li mo nu pé ra sü ti vo".split()
TOXIC_WORDS = ["zorkface", "zorkfaces", "blurgh", "xyxling"]
# Names that collide with the operators' temporary columns, plus some that need quoting.
CLASHING_NAMES = [
    "score",
    "row",
    "size",
    "key",
    "host",
    "first",
    "fingerprint",
    "document",
    "_shard",
    "a.b",
    "a`b",
]
CLASHING_NAMES += ["digest", "shard", "count", "position", "block", "strength"]


def make_prose(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + "." + rng.choice("   \n"))
        num_words -= length
    return "".join(sentences).strip()


def make_junk_text(seed: int) -> str:
    words = make_prose(seed).split()
    variants = [
        " | ".join(words),
        " ".join(words[:1] * 90),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
    ]
    return variants[seed % len(variants)]


def insert_toxic_words(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_labelled_corpus(num_docs: int = 700) -> tuple[list[tuple], list[tuple]]:
    """Return documents and their ground-truth labels. Every seventh document is junk and every ninth is toxic."""
    labels = [
        (doc_id, int(doc_id % 7 > 0), int(doc_id % 9 == 0))
        for doc_id in range(num_docs)
    ]
    texts = [
        make_prose(doc_id, 60 + doc_id % 200) if good else make_junk_text(doc_id)
        for doc_id, good, _ in labels
    ]
    texts = [
        insert_toxic_words(text, doc_id) if toxic else text
        for text, (doc_id, _, toxic) in zip(texts, labels)
    ]
    return [
        (doc_id, text, "en", f"site{doc_id % 4}", len(text))
        for doc_id, text in enumerate(texts)
    ], labels


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short and special-character texts, plus two that span many passages."""
    special_texts = [
        "ÄB Äb\x0bx\x1cy z w",
        "nul\x00 \U0001f600 日本語",
        "a\r\nb\n\n\nc\n",
    ]
    return [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        *special_texts,
        make_prose(1, 60_000),
        "x" * 300_000,
    ]


def edge_case_documents() -> list[tuple]:
    """Return rows for the edge-case texts, plus rows with a null id or source, a duplicate row and a duplicate id."""
    rows = [
        (9000 + i, text, None, ["site0", None][i % 2], None)
        for i, text in enumerate(edge_case_texts())
    ]
    duplicate_row = (9100, make_prose(9100), "en", "site1", 0)
    null_id_rows = [
        (None, make_prose(9101), "en", "site1", 0),
        (None, None, None, None, None),
    ]
    return [
        *rows,
        *null_id_rows,
        duplicate_row,
        duplicate_row,
        (9100, make_prose(9102), "en", "site2", 0),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame. Rows may omit trailing columns after the text."""
    return literal_table(spark, rows, corpus.DOCUMENTS).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *[create_map(lit(1), lit(name)).alias(name) for name in CLASHING_NAMES]
    )


def write_corpus(spark: SparkSession, output_dir: Path, **rows: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in ("documents", "labels", "pages", "embeddings", "conversations"):
        df = literal_table(spark, rows.get(name, []), getattr(corpus, name.upper()))
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_sample_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]
