"""Boilerplate lines: those that a large share of a site's pages contain.

Navigation, legal notes and slogans repeat on one site but not on others, so a line is
judged within its site: pages with the line divided by all pages of the site. Where copies
of a text still have to be thinned out afterwards, near-copies can count as one page, so
that a much copied text keeps its lines.

Lines are compared without the white space around them, by a 64-bit hash. A site's
boilerplate is short by construction: a line on more than MAX_SHARE of the pages leaves
room for at most (lines per page / MAX_SHARE) such lines. So one row per site holds
them, and large sites are joined in parts, as many as their size asks for.

Rows without a site or text stay as they are. Empty lines are never boilerplate. Other
columns are kept, but for an earlier ``n_dropped_lines``, which is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm import simhash
from cellscope.llm.components import connected_components
from cellscope.session import written

# Share of a site's pages above which a line is boilerplate, and the fewest such pages.
MAX_SHARE = 0.05
MIN_PAGES = 3
# A part of a site holds at most one in so many of all rows.
PARTS_OF_ALL = 1000
# What is cut from both ends of a line before it is compared.
WHITE = " \t\r\v\f\u00a0"

# Elements whose text nobody reads, and tags that end a line.
UNSEEN = r"(?is)<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>"
LINE_ENDS = (
    r"(?i)</?(?:address|article|aside|body|br|button|dd|div|dl|dt|footer|form|h[1-6]|head|header"
    r"|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)


def page_text(html: Column) -> Column:
    """The readable text of a web page, one block element a line."""
    text = F.regexp_replace(F.regexp_replace(html, UNSEEN, " "), r"[\t\r\n\f]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, LINE_ENDS, "\n"), r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.btrim(F.regexp_replace(text, r"\n[ \n]+", "\n"), F.lit(" \n"))


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without a leading www."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _near_copies(texts: DataFrame) -> DataFrame:
    """Set ``page`` to the group of near-copies that a text belongs to."""
    # Written once: the fingerprints are needed both to find the groups and to count by them.
    prints = written(simhash.add_fingerprint(texts).drop("text"), "page-lines")
    groups = connected_components(simhash.near_links(prints.select("fingerprint").distinct()))
    return prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "site", F.coalesce("root", "fingerprint").alias("page"), "lines"
    )


def boilerplate_lines(
    df: DataFrame, site: str, text: str, max_share: float, min_pages: int, near_copies_once: bool
) -> DataFrame:
    """(site, lines): the hashes of every site's boilerplate lines."""
    rows = F.filter(F.split(text, "\n"), lambda r: _bare(r) != "")
    pages = df.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(site).alias("site"), F.col(text).alias("text"), F.array_distinct(F.transform(rows, _line_hash)).alias("lines")
    )
    if near_copies_once:
        pages = _near_copies(pages)
        totals = pages.select("site", "page").distinct()
        lines = pages.select("site", "page", F.explode("lines").alias("line")).distinct()
    else:
        totals, lines = pages, pages.select("site", F.explode("lines").alias("line"))
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    return (
        counts.join(totals.groupBy("site").agg(F.count("*").alias("total")), "site")
        .where(F.col("n") > max_share * F.col("total"))
        .groupBy("site")
        .agg(F.collect_set("line").alias("lines"))
    )


def _large_sites(df: DataFrame, site: str) -> DataFrame:
    """(site, parts) of the sites with more than one in PARTS_OF_ALL rows: fewer than PARTS_OF_ALL."""
    sizes = df.where(F.col(site).isNotNull()).groupBy(F.col(site).alias("site")).agg(F.count("*").alias("n"))
    share = F.col("n") * PARTS_OF_ALL / F.lit(max(1, df.count()))
    return sizes.select("site", F.ceil(share).cast("int").alias("parts")).where("parts > 1")


def drop_boilerplate(
    df: DataFrame,
    site: str,
    text: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    near_copies_once: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and count them in ``n_dropped_lines``."""
    df = df.drop("n_dropped_lines")
    large = _large_sites(df, site)
    found = boilerplate_lines(df, site, text, max_share, min_pages, near_copies_once)
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    found = found.join(F.broadcast(large), "site", "left").select("site", F.explode(parts).alias("part"), "lines")

    # Whole rows stay in one column, so that none of their names can clash with ours.
    pages = df.select(F.col(site).alias("site"), F.col(text).alias("text"), F.struct("*").alias("row"))
    pages = pages.join(F.broadcast(large), "site", "left").withColumn(
        "part", F.pmod(F.xxhash64("text"), F.coalesce("parts", F.lit(1))).cast("int")
    )
    rows = F.split("text", "\n")
    kept = F.filter(rows, lambda r: (_bare(r) == "") | ~F.array_contains("lines", _line_hash(r)))
    return (
        pages.join(found, ["site", "part"], "left")
        .withColumn("kept", F.when(F.col("lines").isNotNull() & F.col("text").isNotNull(), kept))
        .withColumn("row", F.col("row").withField(f"`{text}`", F.coalesce(F.array_join("kept", "\n"), "text")))
        .select("row.*", F.coalesce(F.size(rows) - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped_lines"))
    )
