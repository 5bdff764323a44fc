"""Extraction from fetched HTML pages: link lists, marked sections, speeches.

Everything is plain string search (instr/locate/substring) and regular
expressions evaluated by Spark; pages are never parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _between(html: Column, start: str, end: str, keep_start: bool = True) -> Column:
    """Text from the first ``start`` up to the first ``end`` after it; null if either is absent."""
    s = F.instr(html, start)
    e = F.call_function("locate", F.lit(end), html, s + F.lit(len(start)))
    from_pos = s if keep_start else s + F.lit(len(start))
    return F.when((s > 0) & (e > 0), html.substr(from_pos, e - from_pos))


def extract_section(pages: DataFrame, start: str, end: str, html: str = "html",
                    out: str = "section") -> DataFrame:
    """Add the text from ``start`` (kept) to the first ``end`` after it (dropped)."""
    return pages.withColumn(out, _between(F.col(html), start, end))


def latest_fetch(pages: DataFrame, key: str = "url", at: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the latest fetch (ties: highest page_id)."""
    cols = [c for c in pages.columns if c != key]
    latest = F.max_by(F.struct(*cols), F.struct(F.col(at), F.col("page_id")))
    return pages.groupBy(key).agg(latest.alias("_p")).select(key, "_p.*")


def extract_links(pages: DataFrame, start: str, end: str, url: str = "url",
                  html: str = "html") -> DataFrame:
    """(url, position, href) for every ``<a href="X">`` inside the marked region."""
    region = _between(F.col(html), start, end, keep_start=False)
    hrefs = F.regexp_extract_all(region, F.lit('<a href="([^"]*)">'), 1)
    return (pages.select(F.col(url).alias("index_url"), F.posexplode(hrefs).alias("pos", "href"))
            .select("index_url", (F.col("pos") + 1).cast("int").alias("position"), "href"))


def pages_to_corpus(pages: DataFrame, links: DataFrame, heading_tag: str = "h3",
                    end_marker: str = '<div class="pager">', keep: str = "all") -> DataFrame:
    """Speech pages (url's last segment is a listed href) to (url, year, title, body).

    The heading must end in ', YYYY'; pages without it or without the end
    marker give no row. ``keep="last"`` keeps only the latest-fetched speech
    of each year (a max_by per year, not a window) instead of every speech.
    """
    open_tag, close_tag = f"<{heading_tag}>", f"</{heading_tag}>"
    targets = links.select(F.col("href").alias("_slug")).distinct()
    speech = pages.withColumn("_slug", F.substring_index(F.col("url"), "/", -1))
    speech = speech.join(targets, on="_slug", how="left_semi")
    section = _between(F.col("html"), open_tag, end_marker)
    close = F.instr(F.col("_section"), close_tag)
    heading = F.col("_section").substr(F.lit(len(open_tag) + 1), close - F.lit(len(open_tag) + 1))
    body = F.col("_section").substr(close + F.lit(len(close_tag)), F.lit(1 << 30))
    out = (speech.withColumn("_section", section)
           .filter(F.col("_section").isNotNull() & (close > 0))
           .withColumn("_heading", heading)
           .filter(F.col("_heading").rlike(r", [0-9]{4}\z")))
    result = out.select(
        "url", "fetched_at",
        F.substring(F.col("_heading"), -4, 4).cast("int").alias("year"),
        F.expr("substring(_heading, 1, length(_heading) - 6)").alias("title"),
        body.alias("body"))
    if keep == "last":
        best = F.max_by(F.struct("url", "title", "body"), F.struct("fetched_at", "url"))
        result = result.groupBy("year").agg(best.alias("_b")).select("_b.url", "year", "_b.title", "_b.body")
        return result.select("url", "year", "title", "body")
    return result.select("url", "year", "title", "body")
