"""Queries that run this package's operators with production settings on a directory of corpus tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    first,
    length,
    lit,
    lower,
    lpad,
    md5,
    size,
    when,
)

from homeward.llm import (
    collocations,
    jaccard,
    licenses,
    main_text,
    mixing,
    pieces,
    quality,
    simhash,
    top_k,
    toxicity,
)
from homeward.llm.corpus import Corpus, with_row_position
from homeward.llm.warc import MIN_REVISIT_BYTES, WarcArchive
from homeward.runtime.folders import scratch_folder
from homeward.runtime.lineage import pin
from homeward.runtime.skew import KeyDistribution, skew_join

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_SCORE = 0.3
# The fold each classifier holds out for evaluation, as (fold index, number of folds).
QUALITY_FOLD, TOXICITY_FOLD = (0, 5), (2, 4)
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_EPOCHS = 2
VECTOR_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5
WATCHED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASES_PER_LANGUAGE = 2_000
MIN_ROWS_TO_ENCODE = 8_000


def in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_quality_ranker(corpus: Corpus) -> quality.QualityRanker:
    return quality.fit_on_labels(
        corpus.documents, corpus.labels.filter(~in_fold(*QUALITY_FOLD))
    )


def fit_toxicity_model(corpus: Corpus) -> toxicity.ToxicityModel:
    in_training = ~in_fold(*TOXICITY_FOLD)
    return toxicity.fit_on_labels(
        corpus.documents.filter(in_training), corpus.labels.filter(in_training)
    )


def training_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(MIX_WEIGHTS), MIX_VOLUME, MIX_EPOCHS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    corpus = Corpus(spark, data_dir)
    scores = quality.score_quality(
        corpus.documents, fit_quality_ranker(corpus), pass_mark=DECISION_SCORE
    )
    return _predictions(scores, QUALITY_FOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out from training."""
    corpus = Corpus(spark, data_dir)
    scores = corpus.documents.select(
        "doc_id", fit_toxicity_model(corpus).score("text").alias("score")
    )
    return _predictions(scores, TOXICITY_FOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return training_mix(Corpus(spark, data_dir).documents).usage()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th id by quantised inner product, excluding self-matches."""
    embeddings = Corpus(spark, data_dir).embeddings
    vectors = embeddings.select(
        "vec_id", top_k.quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0),
        vectors,
        NEIGHBOURS,
        skip_own=True,
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS MATERIALIZED (
  SELECT row_number() OVER () AS place, vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
  SELECT q.place, q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
  FROM vectors q JOIN vectors d ON q.place <> d.place WHERE q.vec_id % {QUERY_SPACING} = 0)
SELECT query_id, (row_number() OVER (PARTITION BY place ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= {NEIGHBOURS}"""


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with reference-library parity and round-trip checks."""
    return encode_documents(Corpus(spark, data_dir).documents)


def encode_documents(
    docs: DataFrame, model_path: str | None = None, *passthrough_cols: str
) -> DataFrame:
    """Tokenize each row of ``docs`` into ``(doc_id, ids, parity, round_trip, n_tokens)`` plus ``passthrough_cols``."""
    encoded = pieces.encode_verified("text", pieces.read_model(model_path)).alias(
        "checked"
    )
    n_tokens = coalesce(array_size("checked.ids"), lit(0)).alias("n_tokens")
    return docs.select("doc_id", encoded, *passthrough_cols).select(
        "doc_id", "checked.*", n_tokens, *passthrough_cols
    )


def encode_mix(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, ids, parity, round_trip, n_tokens, position)`` per row, with its position in ``docs``.

    Duplicates of a document are grouped and encoded once. Hot ids are salted across several groups to limit skew.
    """
    salted = KeyDistribution.measure(docs, ["doc_id"]).scatter(
        with_row_position(docs, "doc_id", "text")
    )
    grouped = salted.groupBy(md5("text"), *salted.drop("text", "position").columns)
    deduplicated = grouped.agg(
        first("text").alias("text"), collect_list("position").alias("positions")
    )
    # Every task loads the model, so avoid small partitions.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        docs.count() // MIN_ROWS_TO_ENCODE,
    )
    tokens = encode_documents(
        deduplicated.coalesce(num_partitions), model_path, "positions"
    )
    return tokens.withColumn("position", explode("positions")).drop("positions")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length in code points and the path of its container element."""
    articles = main_text.extract_main_text(Corpus(spark, data_dir).pages)
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each record's payload metadata, resolving revisits to their responses."""
    with scratch_folder(spark, "archive") as folder:
        archive = WarcArchive(spark, folder.path)
        archive.write(Corpus(spark, data_dir).pages)
        records = pin(
            archive.read()
            .withColumn("own_bytes", length("payload").cast("long"))
            .drop("payload")
        )
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS holder", "page_id AS holder_page", "own_bytes AS payload_bytes"
    )
    resolved = skew_join(
        records.withColumn("holder", coalesce("refers_to", "record_id")),
        responses.distinct(),
        ["holder"],
    )
    refers_to = when(col("record_type") == "revisit", col("holder_page")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
    CASE WHEN payload_bytes >= {MIN_REVISIT_BYTES}
      THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
  FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's watchlist match positions, detected licences and maximum confidence."""
    watchlist = [
        licenses.make_watchlist_signature(phrase, label)
        for phrase, label in WATCHED_PHRASES.items()
    ]
    scan = licenses.scan("text", [*watchlist, *licenses.load_default_signatures()])
    scanned = (
        Corpus(spark, data_dir)
        .documents.select("doc_id", scan.alias("scan"))
        .select("doc_id", "scan.*")
    )
    watchlist_matches = F.filter(
        "detections", lambda detection: detection["kind"] == "watched"
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(watchlist_matches).cast("long").alias("n_base"),
        array_min(watchlist_matches["start"]).alias("first_word"),
        array_max(watchlist_matches["start"]).alias("last_word"),
        array_join(licenses.distinct_labels(watchlist_matches), ",").alias(
            "base_labels"
        ),
        array_join(licenses.distinct_labels(col("detections")), ",").alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its connected component at 80% Jaccard."""
    return jaccard.similar_groups(Corpus(spark, data_dir).documents)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top collocations, with counts of the phrase (a), its parts (l, r) and all words (n)."""
    phrases = collocations.mine_collocations(Corpus(spark, data_dir).documents)
    return collocations.top_collocations(phrases, PHRASES_PER_LANGUAGE).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total AS n",
        "score",
    )


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
  FROM documents),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
occurrences AS (
  SELECT lang, unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
  FROM pieces, range(1, {collocations.MAX_WORDS} + 1) sizes(size)),
frequent AS (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= {collocations.MIN_COUNT}),
weakest AS (
  SELECT p.lang, array_to_string(p.words, ' ') AS phrase, p.a, head.a AS l, rest.a AS r, n,
    (1000::HUGEINT * p.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) p JOIN totals USING (lang)
  JOIN frequent head ON head.lang = p.lang AND head.words = p.words[: cut]
  JOIN frequent rest ON rest.lang = p.lang AND rest.words = p.words[cut + 1 :]
  QUALIFY row_number() OVER (PARTITION BY p.lang, p.words ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM weakest p WHERE NOT EXISTS (
  FROM weakest longer WHERE longer.lang = p.lang AND longer.a = p.a AND longer.phrase <> p.phrase
    AND contains(' ' || longer.phrase || ' ', ' ' || p.phrase || ' '))
QUALIFY rank <= {PHRASES_PER_LANGUAGE}"""


def _predictions(scores: DataFrame, held_out_fold: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= DECISION_SCORE).cast("int")
    return scores.select(
        "doc_id",
        in_fold(*held_out_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
