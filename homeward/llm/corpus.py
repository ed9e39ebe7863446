"""Schemas and readers for the Parquet tables of a training corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from homeward.llm.rows import adaptive_left_join
from homeward.runtime.folders import Folder, escape_glob
from homeward.runtime.numbering import add_row_numbers_presorted, add_running_totals

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
PAGES = "page_id long, url string, html string"
EMBEDDINGS = "vec_id long, embedding array<float>"
CONVERSATIONS = "conv_id long, turn long, role string, text string"

# Spark does not divide a file into splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as ``<name>.parquet``, with at least the columns in the schemas above."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return read_texts(self.spark, f"{self.folder}/documents.parquet")

    @property
    def pages(self) -> DataFrame:
        """Raw crawled web pages."""
        return read_texts(self.spark, f"{self.folder}/pages.parquet")

    @property
    def labels(self) -> DataFrame:
        """Binary labels for a subset of the documents: 1 for good quality or toxic content, otherwise 0."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/labels.parquet"))

    @property
    def embeddings(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(f"{self.folder}/embeddings.parquet"))

    @property
    def conversations(self) -> DataFrame:
        """Chat conversations, one row per turn."""
        return self.spark.read.parquet(
            escape_glob(f"{self.folder}/conversations.parquet")
        )


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if it is too small for one split per core."""
    df = spark.read.parquet(escape_glob(path))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if Folder(spark, path).size() < num_cores * MIN_SPLIT_BYTES
        else df
    )


def with_row_position(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add each row's 1-based ``position``.

    For a Parquet table, positions follow file name and then row index, regardless of input splits or repartitioning.
    Other DataFrames are numbered in their current partition order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed_df = rows.select(
            *columns,
            metadata["file_path"].alias("_file"),
            metadata["row_index"].alias("_row"),
        )
    except AnalysisException:
        numbered_df = add_row_numbers_presorted(
            rows.select(*columns, spark_partition_id().alias("_part")), [], ["_part"]
        )
        return numbered_df.select(*columns, "position")
    file_row_counts = indexed_df.groupBy("_file").agg(
        (F.max("_row") + 1).alias("_rows")
    )
    end_offsets = add_running_totals(file_row_counts, [], ["_file"], _end=col("_rows"))
    return adaptive_left_join(indexed_df, end_offsets, "_file").select(
        *columns, expr("_end - _rows + _row + 1 AS position")
    )
