"""Main text of web pages, found where the pages of a host usually have it.

Every page names the container that most likely is its article.  The pages of a
host vote on the path of tags and classes that leads there, and the text is
then taken from the winning paths.  So one page with a short article or a long
sidebar follows the others of its host.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.batches import text_slices
from ratelens.llm.page_blocks import main_container, parse_page, text_under
from ratelens.session import new_run_dir
from ratelens.sources.tables import read_table

MIN_SHARE = 0.1


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def article_paths(pages: DataFrame, url: str = "url", html: str = "html", min_share: float = MIN_SHARE) -> DataFrame:
    """``host`` and ``paths``: where its pages have their articles, by votes, then by name.

    A path needs ``min_share`` of the votes of its host, so a host has few of
    them however many pages and templates it has.  Pages without text do not vote.
    """

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            found = []
            for text in part["html"].to_pylist():
                page = parse_page(text or "")
                found.append(page.containers[main_container(page)].path if page.blocks else None)
            yield pa.RecordBatch.from_arrays([part["host"], pa.array(found, pa.string())], ["host", "path"])

    hosts = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
    votes = hosts.mapInArrow(vote, "host string, path string").where("path IS NOT NULL").groupBy("host", "path").agg(F.count("path").alias("votes"))
    spark, where = pages.sparkSession, new_run_dir(pages.sparkSession, "article-votes")
    votes.write.parquet(where)
    votes = spark.read.parquet(where)
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    winners = votes.join(totals, "host").where(F.col("votes") >= F.col("total") * min_share)
    listed = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return winners.groupBy("host").agg(F.transform(listed, lambda p: p["path"]).alias("paths"))


def extract_articles(
    pages: DataFrame, url: str = "url", html: str = "html", text: str = "text", min_share: float = MIN_SHARE
) -> DataFrame:
    """All rows of ``pages`` with the main text in place of the HTML.

    Blocks such as paragraphs and headings are lines, character references are
    decoded, and white space within a block is one space.  The text comes from
    the first path of the host that has any in this page, or else from the
    container that scores best.  Null, empty and textless pages have an empty
    text.  A column named like ``text`` is replaced.

    The paths of all hosts are a stored table.  Spark sends it to every task
    if it is small, and otherwise joins by host and splits large hosts.
    """
    spark, where = pages.sparkSession, new_run_dir(pages.sparkSession, "article-paths")
    article_paths(pages, url, html, min_share).write.parquet(where)
    paths = spark.read.parquet(where).toDF("__host", "__paths")
    keep = [c for c in pages.columns if c not in (html, text)]
    schema = pages.select(*keep, F.lit("").alias(text)).schema

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, html):
            texts = [_article(page or "", own or []) for page, own in zip(part[html].to_pylist(), part["__paths"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(texts, pa.string())], [*keep, text])

    joined = pages.join(paths, host_of(pages[url]) == paths["__host"], "left")
    return joined.select(*(pages[c] for c in [*keep, html]), "__paths").mapInArrow(extract, schema)


def _article(html: str, paths: list[str]) -> str:
    page = parse_page(html)
    for path in paths:
        if text := text_under(page, path):
            return text
    return text_under(page, page.containers[main_container(page)].path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
