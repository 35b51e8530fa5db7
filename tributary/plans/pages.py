"""Stored web page jobs: navigation links and titled text fields.

Pages are ``(page_id, url, html)``. Each task parses its own pages with the
standard-library HTML parser, one page at a time, through Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions.html import field_texts, first_links
from tributary.sources.tables import table

LINK_SCHEMA = "page_id long, position int, text string, href string"
# Default text fields: the page title as the quote and the footer as its author line.
FIELDS = {"word": ("h1", None), "author": ("footer", None)}


def pages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "pages").select("page_id", "html")


def extract_links(spark: SparkSession, root: str, container: str = "nav", item: str = "li") -> DataFrame:
    """The first link of each navigation item: page, position (from 0), text and href."""
    def run(batches):
        for pdf in batches:
            rows = [(pid, i, text, href)
                    for pid, html in zip(pdf["page_id"], pdf["html"])
                    for i, (text, href) in enumerate(first_links(html, container, item))]
            yield pd.DataFrame(rows, columns=["page_id", "position", "text", "href"])
    return pages(spark, root).mapInPandas(run, LINK_SCHEMA)


def extract_fields(spark: SparkSession, root: str,
                   fields: dict[str, tuple[str, str | None]] | None = None) -> DataFrame:
    """Trimmed text of each named (tag, class) field per page, and the line
    ``『<word>』<author>`` from the first two fields."""
    fields = dict(fields or FIELDS)
    names = list(fields)
    schema = "page_id long, " + ", ".join(f"`{n}` string" for n in names)

    def run(batches):
        for pdf in batches:
            rows = [(pid, *field_texts(html, fields).values()) for pid, html in zip(pdf["page_id"], pdf["html"])]
            yield pd.DataFrame(rows, columns=["page_id", *names])
    out = pages(spark, root).mapInPandas(run, schema)
    quote, author = names[0], names[1] if len(names) > 1 else names[0]
    return out.withColumn("line", F.concat(F.lit("『"), F.coalesce(F.col(quote), F.lit("")), F.lit("』"),
                                           F.coalesce(F.col(author), F.lit(""))))
