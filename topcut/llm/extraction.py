"""Main text extraction from web pages using per-host voting on container paths.

Each page votes for the path to its best container. Votes are counted per host, and all pages are
parsed again using their host's top-ranked paths. This corrects pages where other content outscores
a short article. Votes count distinct texts, so long boilerplate shared by many pages gets one vote,
as does a set of duplicate pages.

Input requires ``page_id``, ``url`` and ``html``. Null or empty html produces empty text. A page with
no host, or none of its host's paths, falls back to its own best container. Ties between paths are
broken in code point order. Pages are parsed in full regardless of length or depth. Each input row
produces one output row, regardless of id. Empty input produces empty output. Other columns are
never read.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from topcut.llm.arrays import rebatch_by_bytes
from topcut.llm.corpus import (
    join_annotations,
    read_table,
    sanitize_text,
    build_output_schema,
)
from topcut.llm.page_layout import Page, path_hash
from topcut.operators.joins import match
from topcut.sources.scratch import materialize

MIN_VOTES = 2

# A host may have several templates, so keep paths with at least this share of the top path's votes.
MIN_SHARE_OF_LEADER = 0.25

# Maximum number of a host's paths attached to each page. Lower-ranked paths are matched by a join.
MAX_LEADING_PATHS = 8

HTML_BYTES_PER_BATCH = 4 << 20


def extract_host(url: str) -> Column:
    """Extract a URL's lower-case host without user, port or ``www.``; null if there is no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _emit_candidate_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "html", HTML_BYTES_PER_BATCH):
        paths, text_hashes = [], []
        for page in map(Page, batch["html"].to_pylist()):
            container = page.best_container()
            text = page.text_of([container])
            paths.append(page.path_to(container) if text else None)
            text_hashes.append(xxhash.xxh64_intdigest(text.encode()) >> 1)
        columns = [
            batch["host"],
            pa.array(paths, pa.string()),
            pa.array(text_hashes, pa.int64()),
        ]
        yield pa.record_batch(columns, ["host", "path", "content"])


def rank_article_paths(pages: DataFrame) -> DataFrame:
    """Return each qualifying article ``path`` per ``host``, with its rank by votes as ``place``."""
    with_host = pages.select(
        extract_host("url").alias("host"), sanitize_text("html")
    ).dropna(subset="host")
    rank_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return (
        with_host.mapInArrow(
            _emit_candidate_paths, "host string, path string, content long"
        )
        .filter("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.count_distinct("content").alias("votes"))
        .filter(F.col("votes") >= MIN_VOTES)
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("leading_votes", F.first("votes").over(rank_window))
        .filter(F.col("votes") >= MIN_SHARE_OF_LEADER * F.col("leading_votes"))
        .select("host", "path", "place")
    )


def _emit_page_path_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "html", HTML_BYTES_PER_BATCH):
        hashes = [list(Page(html).path_hashes()) for html in batch["html"].to_pylist()]
        columns = [batch["page"], pa.array(hashes, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, ["page", "hashes"])


@F.arrow_udf(LongType())
def _hash_paths(paths: pa.Array) -> pa.Array:
    return pa.array(map(path_hash, paths.to_pylist()), pa.int64())


def _with_candidate_paths(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """Add candidate ``paths``: the host's top paths, then the page's best lower-ranked match."""
    sorted_paths = F.sort_array(F.collect_list(F.struct("place", "path")))["path"]
    top_paths = paths.filter(F.col("place") <= MAX_LEADING_PATHS).groupBy("host")
    pages = match(pages, top_paths.agg(sorted_paths.alias("paths")), ["host"], "left")
    overflow_paths = paths.filter(F.col("place") > MAX_LEADING_PATHS)
    if overflow_paths.isEmpty():
        return pages

    page_key = F.struct("host", F.unhex(F.sha2("html", 256)).alias("digest"))
    page_paths = (
        match(pages, overflow_paths.select("host").distinct(), ["host"], "left_semi")
        .select(page_key.alias("page"), "html")
        .mapInArrow(
            _emit_page_path_hashes,
            "page struct<host: string, digest: binary>, hashes array<long>",
        )
        .select("page", "page.host", F.explode("hashes").alias("hash"))
    )
    matched = match(
        page_paths,
        overflow_paths.withColumn("hash", _hash_paths("path")),
        ["host", "hash"],
    )
    best_paths = materialize(
        matched.groupBy("page").agg(F.min_by("path", "place").alias("path"))
    )
    extended = F.array_compact(F.array_append("paths", F.col("further")))
    return (
        join_annotations(pages, page_key, best_paths, "further")
        .withColumn("paths", extended)
        .drop("further")
    )


def extract_main_text(html: str, paths: Sequence[str] = ()) -> tuple[str, str, bool]:
    """Return the article text, its path, and whether that path is one of the host's ``paths``."""
    page = Page(html)
    for path in paths:
        if containers := page.containers_at(path):
            return page.text_of(containers), path, True
    path = page.path_to(page.best_container())
    return page.text_of(page.containers_at(path)), path, False


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "html", HTML_BYTES_PER_BATCH):
        pages = zip(batch["html"].to_pylist(), batch["paths"].to_pylist(), strict=True)
        extracted = zip(
            *(extract_main_text(html, paths or ()) for html, paths in pages),
            strict=True,
        )
        columns = [batch["page_id"], batch["url"], *map(pa.array, extracted)]
        yield pa.record_batch(
            columns, ["page_id", "url", "text", "path", "by_consensus"]
        )


def extract_articles(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract each page's article ``text``.

    ``paths`` is the ``rank_article_paths`` output of an earlier crawl. If omitted, it is computed
    from ``pages``.
    """
    paths = materialize(rank_article_paths(pages)) if paths is None else paths
    with_host = pages.select(
        "page_id", "url", sanitize_text("html"), extract_host("url").alias("host")
    )
    added_fields = "text string, path string, by_consensus boolean"
    return _with_candidate_paths(with_host, paths).mapInArrow(
        _extract_batches, build_output_schema(pages, ["page_id", "url"], added_fields)
    )


def html_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with one block per line."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    articles = extract_articles(read_table(spark, source_dir, "pages"))
    return articles.select("page_id", "url", "text", n_chars, "path", "by_consensus")
