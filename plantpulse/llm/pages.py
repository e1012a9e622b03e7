"""Text of web pages without the lines that many hosts repeat, such as menus, notices and footers."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.boilerplate import boilerplate_lines
from plantpulse.llm.common import materialise, table
from plantpulse.llm.textscan import chunks
from plantpulse.session import ship_package

MIN_HOSTS = 5
INLINE = {"a", "b", "em", "i", "span", "strong"}
HIDDEN = {"script", "style", "title"}


class _Visible(HTMLParser):
    """Gathers the character data of a page, line by line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list[str]] = [[]]
        self.inside: str | None = None

    def _border(self, tag: str) -> None:
        if tag not in INLINE:
            self.lines.append([])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._border(tag)
        if tag in HIDDEN and not self.inside:
            self.inside = tag

    def handle_endtag(self, tag: str) -> None:
        self._border(tag)
        if tag == self.inside:
            self.inside = None

    def handle_data(self, data: str) -> None:
        if not self.inside:
            self.lines[-1].append(data)


def visible_lines(html: str) -> list[str]:
    """Lines of a page's text. Tags end a line unless they are inline; runs of white space become one space."""
    page = _Visible()
    page.feed(html)
    page.close()
    lines = (" ".join("".join(parts).split()) for parts in page.lines)
    return [line for line in lines if line]


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user and port; null if it has none."""
    place = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\\\s]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(place, r"^.*@|:[0-9]*$", "")), F.lit(""))


def _split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, host, html) to (key, host, lines); a null page has null lines."""
    for batch in batches:
        for first, pages in chunks(batch.column(2)):
            lines = [None if page is None else visible_lines(page) for page in pages.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(first, len(pages)) for i in (0, 1)), pa.array(lines, pa.list_(pa.string()))],
                ["key", "host", "lines"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, lines, places of boilerplate) to (key, text, n_lines, n_removed)."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for lines, places in zip(batch.column(1), batch.column(2), strict=True):
            lines, gone = lines.as_py(), set(places.as_py() or ())
            texts.append(None if lines is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
            counts.append(len(lines or ()))
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            ["key", "text", "n_lines", "n_removed"])


def page_texts(pages: DataFrame, key: str = "page_id", html: str = "html", url: str = "url",
               min_hosts: int = MIN_HOSTS) -> DataFrame:
    """Text of every page without boilerplate: key, text, n_lines, n_removed.

    A line is boilerplate if pages of ``min_hosts`` different hosts or more have
    it, letter for letter. Pages without a host count for none, but lose such
    lines too. A null page has a null text and no lines; one that consists of
    boilerplate has an empty text. Rows that repeat all stay; other columns are
    left out.
    """
    ship_package(pages.sparkSession)
    kind = pages.schema[key].dataType.simpleString()
    split = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), F.col(html).alias("html")) \
        .mapInArrow(_split_pages, f"key {kind}, host string, lines array<string>")
    # Row numbers are safe to join on once they are written.
    split = materialise(split.withColumn("row", F.monotonically_increasing_id()), "page-lines")
    found = split.select("row", F.when(F.col("host").isNotNull(), F.xxhash64("host")).alias("site"),
                         F.posexplode("lines").alias("place", "text")).withColumn("line", F.xxhash64("text")).drop("text")
    sites = found.select("line", "site")
    if min_hosts > 1:  # a cheap test spares the lines of one host a sketch
        several = sites.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a != b")
        sites = sites.join(materialise(several.select("line"), "lines-of-several-hosts"), "line", "left_semi")
    common = materialise(boilerplate_lines(sites, min_hosts), "boilerplate-lines")
    places = found.join(common, "line", "left_semi").groupBy("row").agg(F.collect_list("place").alias("places"))
    return split.join(places, "row", "left").select("key", "lines", "places") \
        .mapInArrow(_join_lines, f"key {kind}, text string, n_lines long, n_removed long").withColumnRenamed("key", key)


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages as text, without the lines that five or more hosts repeat."""
    return page_texts(table(spark, folder, "pages"))
