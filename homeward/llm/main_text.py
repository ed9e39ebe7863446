"""Extract the main text of web pages using per-host template consensus.

Pages on the same host share templates. Each page votes for the tag-and-class path of its best container, and votes are
aggregated per host. Each page is then re-extracted using whichever of its paths has the highest win rate. This finds a
short article even when the page contains longer, unmarked boilerplate. The same aggregation detects boilerplate inside
articles: candidate elements whose text appears at the same path in many articles. Votes are deduplicated by article,
so boilerplate cannot win by appearing on every page, and duplicate pages do not cause an article to be classified as
boilerplate.

Null, empty and boilerplate-only pages produce empty text. A page with no host in its URL, or with no winning path,
falls back to its own best container, which also wins ties. Every row is extracted, including duplicates. There is no
limit on page size, nesting depth or the number of templates per host. Empty input produces an empty result, and extra
columns are ignored.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from homeward.llm.page_containers import Containers
from homeward.llm.passages import utf8
from homeward.llm.rows import adaptive_left_join
from homeward.runtime.lineage import frees_tables, store
from homeward.runtime.skew import skew_join

# Thresholds for a path to win: vote count, and votes as a fraction of the articles whose pages contain the path.
MIN_VOTES, MIN_VOTE_SHARE = 2, 0.25
# Thresholds for a candidate to be boilerplate: articles containing it, and their fraction of the articles at that path.
MIN_REPEATS, MIN_REPEAT_SHARE = 3, 0.5

_KEYS = pa.list_(pa.int64())
_BALLOT = pa.struct(
    {"article": pa.int64(), "vote": pa.int64(), "paths": _KEYS, "suspects": _KEYS}
)


def extract_main_text(pages: DataFrame, agreed: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text, path)`` for each row, where ``path`` identifies the source container of the text.

    The text has one line per block, with character references decoded and whitespace collapsed. ``agreed`` is an
    optional precomputed result of :func:`host_consensus`, for example from an earlier crawl.
    """

    @arrow_udf("struct<text: string, path: string>")
    def extract_article(
        pages: pa.Array, winning_paths: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        extracted = (
            Containers(html.decode(errors="replace")).extract(
                winning_path, boilerplate_keys or ()
            )
            for html, winning_path, boilerplate_keys in zip(
                utf8(pages), winning_paths.to_pylist(), boilerplate.to_pylist()
            )
        )
        return pa.array(
            extracted,
            pa.struct({"text": pa.string(), "path": pa.string()}),
            size=len(pages),
        )

    with_corrections = adaptive_left_join(
        pages.select("page_id", "url", "html", _page_key()),
        _host_corrections(pages, agreed),
        "page",
    )
    article = extract_article("html", "winner", "furniture").alias("found")
    return with_corrections.select("page_id", "url", article).select(
        "page_id", "url", "found.*"
    )


@frees_tables
def host_consensus(pages: DataFrame) -> DataFrame:
    """Return ``(host, key, is_path, articles, share)`` for the winning paths and boilerplate in ``(url, html)`` rows."""
    return _aggregate_votes(_collect_page_votes(pages))


@frees_tables
def _host_corrections(pages: DataFrame, agreed: DataFrame | None) -> DataFrame:
    """Return ``(page, winner, furniture)`` only for pages where the host consensus changes the path or flags boilerplate."""
    votes = _collect_page_votes(pages)
    agreed = store(_aggregate_votes(votes)) if agreed is None else agreed
    lookup_keys = votes.select(
        "page", "host", "vote", explode(concat("paths", "suspects")).alias("key")
    )
    matches_by_page = skew_join(lookup_keys, agreed, ["host", "key"]).groupBy(
        "page", "vote"
    )
    corrections = matches_by_page.agg(
        expr(
            "max(IF(is_path, (share, articles, key = vote, key), NULL)).key AS winner"
        ),
        expr("collect_set(IF(is_path, NULL, key)) AS furniture"),
    )
    return corrections.where("winner <> vote OR size(furniture) > 0").drop("vote")


def _collect_page_votes(pages: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_BALLOT))
    def compute_vote(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                Containers(html.decode(errors="replace")).ballot()
                for html in utf8(pages)
            ],
            _BALLOT,
        )

    with_host = pages.select(_host().alias("host"), _page_key(), "html").where(
        "host IS NOT NULL"
    )
    # Materialize before dropping pages with no article; otherwise Spark would parse each page again for the filter.
    votes = store(
        with_host.select("host", "page", compute_vote("html").alias("ballot")).select(
            "host", "page", "ballot.*"
        )
    )
    return votes.where("article IS NOT NULL")


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    path_stats = store(
        votes.select("host", "article", "vote", explode("paths").alias("key"))
        .groupBy("host", "key", "article")
        .agg(expr("max(key = vote) AS won"))
        .groupBy("host", "key")
        .agg(
            expr("true AS is_path"),
            expr("count_if(won) AS articles"),
            expr("avg(int(won)) AS share"),
        )
        .where(col("articles") >= MIN_VOTES)
    )
    repeated_elements = store(
        votes.select("host", "article", "vote", explode("suspects").alias("key"))
        .groupBy("host", "vote", "key")
        .agg(count_distinct("article").alias("articles"))
        .where(col("articles") >= MIN_REPEATS)
    )
    boilerplate = skew_join(
        repeated_elements,
        path_stats.selectExpr("host", "key AS vote", "articles AS votes"),
        ["host", "vote"],
    )
    boilerplate = boilerplate.selectExpr(
        "host", "key", "false AS is_path", "articles", "articles / votes AS share"
    )
    return path_stats.where(col("share") >= MIN_VOTE_SHARE).union(
        boilerplate.where(col("share") >= MIN_REPEAT_SHARE)
    )


def _page_key() -> Column:
    """Return the join key for a page. Rows with the same URL and HTML share a key and get the same corrections."""
    return xxhash64("url", "html").alias("page")


def _host() -> Column:
    host = regexp_extract(
        "url",
        r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]+)",
        1,
    )
    return nullif(lower(host), lit(""))
