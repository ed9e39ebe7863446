"""Pipeline from raw documents to token ids: quality and toxicity filters, near deduplication, source mixing, encoding.

Each stage takes the previous stage's output and the corpus directory, whose labelled documents are used to train the
two filters. All stages but the last preserve the input schema, including extra columns. Null texts are treated as
empty until the last stage, which gives them null token ids. Duplicate rows get the same filter result and are
deduplicated along with the near duplicates. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeward.llm import quality, queries, simhash, toxicity
from homeward.llm.corpus import Corpus, read_texts
from homeward.runtime.folders import scratch_folder, new_scratch_path
from homeward.runtime.lineage import save_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-ranked ``docs`` at the ranker's estimated junk rate. Identical texts get the same result."""
    return quality.filter_by_quality(
        docs, queries.fit_quality_ranker(Corpus(spark, sf_dir))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the decision threshold. Without confirmed toxic examples, all are kept."""
    return toxicity.drop_toxic(
        docs, queries.fit_toxicity_model(Corpus(spark, sf_dir)), queries.DECISION_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group, nulls last. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training mix order, with one row per time sampled and their original ids."""
    return queries.training_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids, parity, round_trip, n_tokens, position)``. Empty texts have no token ids.

    ``position`` is the row's position in ``docs``, and therefore in the mix. Duplicate documents are encoded once.
    """
    return queries.encode_mix(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the shared scratch directory.

    The result is written to ``output_path``, by default a new scratch table. Intermediate tables are deleted.
    """
    docs = Corpus(spark, sf_dir).documents
    *preprocessing_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "stages") as staging_dir:
        for name, stage in preprocessing_stages:
            stage(spark, docs, sf_dir).write.parquet((staging_dir / name).path)
            docs = read_texts(spark, (staging_dir / name).path)
        return save_table(
            last_stage(spark, docs, sf_dir),
            output_path or new_scratch_path(spark, "tokens"),
        )
