"""Main text of web pages, from the containers that the pages of a host agree on.

Each page scores its containers and votes for the path of the best one. The
path that wins on a host is then used for all its pages, so a page with little
text of its own is read like its neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.html import Page, read_page
from starforge.llm.tables import read_table, stored

CONTENT_SHARE = 0.8


def best_container(page: Page) -> tuple[int | None, int]:
    """Number and score of the container that holds the whole article.

    The search starts at the innermost container with most of the page's text outside
    links, and goes up as long as a container adds article text, such as a title or a
    lead. Inside an article element all text is; elsewhere, text that is mostly links is not.
    """
    scores = page.totals(page.plain_chars())
    if not scores[0]:
        return None, 0
    chars, links = page.totals([len(t) for t in page.texts]), page.totals(page.link_chars)
    in_article = page.spread([tag == "article" for tag in page.tags])
    best = max(i for i, score in enumerate(scores) if score >= CONTENT_SHARE * scores[0])
    around = page.parents[best]
    while best and around and (in_article[around] or 2 * (links[around] - links[best]) <= chars[around] - chars[best]):
        best, around = around, page.parents[around]
    return best, scores[best]


def text_at(page: Page, path: int) -> str:
    """Text inside the containers with a path, or inside the page's own best if it has none; path 0 is the page itself."""
    inside = page.spread([0 != p == path for p in page.paths])
    if not any(inside[owner] for owner in page.owners):
        own, _ = best_container(page)
        inside = page.spread([i == (own or 0) for i in range(len(page.paths))])
    return "\n".join(text for text, owner in zip(page.texts, page.owners) if inside[owner])


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page, as column ``text`` beside ``page_id`` and ``url``.

    Reads ``page_id``, ``url`` and ``html`` and ignores other columns. White
    space inside a block becomes one space, and blocks are joined by a line
    break. A null page, or one without text, gives an empty text; repeated
    rows vote and return once each, and pages without a host vote together.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    votes = hosted.select("host", "html").mapInArrow(_votes, "host string, path binary, score long")
    winners = stored(votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
                     .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        _texts, f"page_id {id_type}, url string, text string")


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple[str, bytes], int] = defaultdict(int)
        for host, html in zip(batch["host"], batch["html"]):
            page = read_page(html.as_py())
            best, score = best_container(page)
            if best and page.paths[best]:
                found[host.as_py(), page.paths[best].to_bytes(8)] += score
        yield pa.RecordBatch.from_arrays([
            pa.array([h for h, _ in found], pa.string()), pa.array([p for _, p in found], pa.binary()),
            pa.array(list(found.values()), pa.int64())], ["host", "path", "score"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_at(read_page(html.as_py()), int.from_bytes(path.as_py() or b"")) for html, path in zip(batch["html"], batch["path"])]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def run_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of the whole pages table with its length in characters."""
    return main_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
