"""Extract the article text of each page, using consensus among pages from the same host.

Single-page extraction can mistake a long comment for the article. Pages from one host share a template, so each page
votes for the generalised path of its best container, and is then re-extracted using the winning path. Two paths are
compared only on pages that contain both, so a host may have any number of templates, and they may overlap.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    md5,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.llm.html_containers import ScoredPage, element_path, text_fingerprint
from shelfcast.llm.tasks import Batches, iter_chunks, derive_columns, map_batches
from shelfcast.llm.url_rules import parse_url_parts
from shelfcast.sources.scratch import materialize

MIN_VOTES = 2
# To override a page's own path, another path needs this many times its votes among the pages that contain both.
OVERRIDE_RATIO = 2
# Suspected boilerplate is confirmed once its host repeats the text in this many articles with distinct first lines.
MIN_DISTINCT_ARTICLES = 3


def count_host_path_votes(pages: DataFrame) -> DataFrame:
    """Count the ``votes`` for each ``host`` and ``path`` among the pages that also have text at a ``rival`` path.

    ``rival`` is an MD5 digest; the row where it matches ``path`` holds the total. Counts below ``MIN_VOTES`` are dropped.
    """
    return _aggregate_votes(_page_votes(pages))


def extract_main_text(
    pages: DataFrame, path_votes: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, the ``content_path`` it was found at, and ``by_consensus``.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments. It has one line per block; ``<br>`` ends a block. Each page uses the path that overrides its own with the
    most votes, falling back to its own. If no other page votes for that path and the markup doesn't identify it as the
    article, the page uses its candidate path with the most votes. Ties are broken in lexicographic order.
    ``path_votes`` may be the ``count_host_path_votes`` of an earlier crawl; by default it is computed from ``pages``.

    Every row gets its own result and vote, even if its id is null or duplicated. Null or empty HTML gives empty text,
    very long HTML is not truncated, and pages without a host skip the consensus step. Empty input gives an empty result.
    """

    def extract_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "html"):
            articles = map(
                _extract_article,
                *(
                    chunk[name].to_pylist()
                    for name in ("html", "chosen", "agrees", "boilerplate")
                ),
            )
            text, path, by_consensus = zip(*articles)
            article_columns = [
                pa.array(text),
                pa.array(path, pa.string()),
                pa.array(by_consensus),
            ]
            yield pa.record_batch(
                [chunk["page_id"], chunk["url"], *article_columns], schema.names
            )

    page_votes = materialize(_page_votes(pages))
    # Materialized tables have accurate size statistics, so Spark can broadcast small ones and avoid shuffling the HTML.
    unconfirmed = _find_unconfirmed_pages(
        page_votes,
        materialize(_aggregate_votes(page_votes)) if path_votes is None else path_votes,
    )
    overrides = materialize(
        unconfirmed.join(
            _find_repeated_boilerplate(page_votes), ["host", "page"], "full"
        )
    )
    enriched = (
        _with_host(pages)
        .withColumn("page", _page_digest())
        .join(overrides, ["host", "page"], "left")
    )
    enriched = enriched.withColumn(
        "agrees", coalesce("agrees", col("host") != "", lit(False))
    )
    article_schema = StructType.fromDDL(
        "text string, content_path string, by_consensus boolean"
    )
    schema = StructType([*enriched.select("page_id", "url").schema, *article_schema])
    return map_batches(enriched.drop("host", "page"), extract_batches, schema)


def _with_host(pages: DataFrame) -> DataFrame:
    host = parse_url_parts(col("url"))["host"].alias("host")
    return pages.select(
        "page_id", col("url").cast("string"), host, to_utf8_bytes("html")
    )


def _page_digest() -> Column:
    """Return a hash of the HTML to use as the page's join key, since ids may be null or duplicated."""
    return unhex(sha2("html", 256))


def _page_votes(pages: DataFrame) -> DataFrame:
    """For each ``page`` with a ``host``, return the ``path`` it votes for and the digests of all its ``candidates``.

    ``story`` is the digest of the article's first line, and ``doubts`` holds the digests of its suspected boilerplate.
    """

    def compute_vote(html: pa.Scalar) -> tuple:
        page = ScoredPage(html.as_py().decode())
        if (best := page.best_container()) is None:
            return None, page.path_digests(), False, None, []
        lines = page.lines_at(path := element_path(best))
        first_line_digest = text_fingerprint(lines[0].text if lines else "")
        suspect_digests = sorted({line.doubt for line in lines} - {None})
        return (
            path,
            page.path_digests(),
            page.declares_itself(best),
            first_line_digest,
            suspect_digests,
        )

    pages_with_host = (
        _with_host(pages)
        .filter("host != ''")
        .select("host", _page_digest().alias("page"), "html")
    )
    vote_schema = "path string, candidates array<binary>, is_declared boolean, story binary, doubts array<binary>"
    return derive_columns(
        pages_with_host,
        "html",
        lambda chunk: map(list, zip(*map(compute_vote, chunk))),
        vote_schema,
    )


def _aggregate_votes(page_votes: DataFrame) -> DataFrame:
    path_pairs = page_votes.dropna(subset="path").select(
        "host", "path", explode("candidates").alias("rival")
    )
    vote_counts = path_pairs.groupBy("host", "path", "rival").agg(
        count("*").alias("votes")
    )
    return vote_counts.filter(col("votes") >= MIN_VOTES)


def _find_unconfirmed_pages(page_votes: DataFrame, path_votes: DataFrame) -> DataFrame:
    """Return the pages whose vote isn't confirmed by their host, with the replacement path (``chosen``), if any."""
    path_digest = unhex(md5("path"))
    pairwise_votes = path_votes.select("host", path_digest, "rival", "votes")
    total_votes = path_votes.filter(path_digest == col("rival")).selectExpr(
        "host", "rival AS candidate", "path AS offer", "votes"
    )
    candidates = page_votes.withColumns(
        {"own": path_digest, "candidate": explode("candidates")}
    )
    is_own_path = col("candidate") == col("own")
    has_min_votes = isnotnull("votes")
    comparisons = (
        candidates.join(total_votes, ["host", "candidate"], "left")
        .filter(is_own_path | has_min_votes)
        .join(
            pairwise_votes.toDF("host", "candidate", "own", "wins"),
            ["host", "candidate", "own"],
            "left",
        )
        .join(
            pairwise_votes.toDF("host", "own", "candidate", "losses"),
            ["host", "candidate", "own"],
            "left",
        )
    )

    def build_sort_key(tier: int, votes_col: str) -> Column:
        return struct(
            lit(tier).alias("tier"), (-col(votes_col)).alias("behind"), "offer"
        )

    sort_key = (
        when(
            col("wins") >= OVERRIDE_RATIO * coalesce("losses", lit(1)),
            build_sort_key(0, "wins"),
        )
        .when(has_min_votes & is_own_path, build_sort_key(1, "votes"))
        .when(has_min_votes & ~col("is_declared"), build_sort_key(2, "votes"))
    )
    chosen_paths = comparisons.groupBy("host", "page", "path").agg(
        F.min(sort_key)["offer"].alias("chosen")
    )
    return (
        chosen_paths.withColumn("agrees", col("chosen").eqNullSafe(col("path")))
        .filter("NOT agrees")
        .drop("path")
    )


def _find_repeated_boilerplate(page_votes: DataFrame) -> DataFrame:
    """Return the pages with suspected boilerplate that repeats across their host, and the digests of those elements."""
    suspects = page_votes.select(
        "host", "page", "story", explode("doubts").alias("doubt")
    )
    article_counts = suspects.groupBy("host", "doubt").agg(
        count_distinct("story").alias("stories")
    )
    repeated = suspects.join(
        article_counts.filter(col("stories") >= MIN_DISTINCT_ARTICLES),
        ["host", "doubt"],
        "left_semi",
    )
    return repeated.groupBy("host", "page").agg(
        collect_set("doubt").alias("boilerplate")
    )


def _extract_article(
    html: bytes, chosen: str | None, agrees: bool, boilerplate: list | None
) -> tuple[str, str | None, bool]:
    page = ScoredPage(html.decode())
    boilerplate_digests = set(boilerplate or ())
    if chosen and (text := page.article_at(chosen, boilerplate_digests)):
        return text, chosen, True
    if (best := page.best_container()) is None:
        return "", None, False
    return (
        page.article_at(element_path(best), boilerplate_digests),
        element_path(best),
        agrees,
    )
