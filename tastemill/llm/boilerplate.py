"""Remove boilerplate lines repeated across a site's pages, using only Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize

# HTML elements that begin or end a line.
BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h[1-6] header hr li main nav "
    "ol p pre section table td th title tr ul"
).split()
# Common character entities; the ampersand comes last so that nothing is decoded twice.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

_LINE_BREAK = rf"(?is)<(?:/?(?:{'|'.join(BLOCK_TAGS)})\b[^<>]*+>|(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?(\[[^\]/?#]*+\]|[^/?#:]*+)"


def visible_text(html: Column) -> Column:
    """Extract text from HTML, one line per block, stripping scripts, styles, comments, tags and blank lines."""
    text = F.regexp_replace(
        F.regexp_replace(html, _LINE_BREAK, "\n"), r"<[/!?A-Za-z][^<>]*+>", ""
    )
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), _trim_line), ""), "\n"
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info or port, or null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def remove_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages with the same ``url`` host.

    A line must also appear on at least ``min_pages`` pages, so that small sites don't lose all their content. Lines are
    trimmed and compared by 64-bit hash, and blank lines are kept. Adds or overwrites the columns ``host``, ``n_lines``
    and ``n_dropped``; other columns pass through.

    No rows are dropped. Null text stays null and has zero lines. Null-text rows and duplicate rows all count toward
    their host's page total. Pages without a host are unchanged, and lines exactly at the ratio are kept. Long texts are
    not truncated, and empty input yields empty output.

    Only hashes are counted, with map-side partial aggregation. Regardless of page count, a host has at most
    ``1 / max_ratio`` times as many boilerplate lines as its average page has lines. They are therefore joined to the
    pages as one small array per host, which lets Spark split a skewed host across tasks.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("need 0 < max_ratio <= 1")
    base = pages.drop("host", "n_lines", "n_dropped")
    parsed = base.select(
        F.struct("*").alias("row"), extract_host(F.col("url")).alias("host")
    )
    parsed = parsed.withColumn("lines", F.split("row.text", "\n"))
    hashes = F.array_distinct(F.transform("lines", _line_hash))
    with_host = parsed.filter("host IS NOT NULL")
    lines = with_host.select("host", F.explode_outer(hashes).alias("line")).filter(
        F.col("line") != _line_hash(F.lit(""))
    )
    line_counts = (
        lines.groupBy("host", "line").count().filter(F.col("count") >= min_pages)
    )
    line_stats = join_summary(
        line_counts,
        with_host.groupBy("host").agg(F.count("*").alias("pages")),
        ["host"],
    )
    boilerplate = line_stats.filter(f"count > pages * {max_ratio:.12f}BD").groupBy(
        "host"
    )
    boilerplate = materialize(
        boilerplate.agg(F.sort_array(F.collect_list("line")).alias("common"))
    )

    content_lines = F.filter(
        "lines", lambda line: ~_sorted_contains(F.col("common"), _line_hash(line))
    )
    cleaned = parsed.join(boilerplate, "host", "left").select(
        "row",
        "host",
        "lines",
        F.when(F.col("common").isNull(), F.col("lines"))
        .otherwise(content_lines)
        .alias("kept"),
    )
    cleaned = cleaned.withColumn(
        "row", F.col("row").withField("text", F.array_join("kept", "\n"))
    )
    return cleaned.selectExpr(
        "row.*",
        "host",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_dropped",
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))


def _sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search a non-empty ascending array. A linear scan would be quadratic on sites with long pages."""

    def advance(acc: Column, power: Column) -> Column:
        probe = acc["at"] + F.pow(2, power).cast("int")
        return F.when(
            F.get(sorted_array, probe) <= acc["value"], acc.withField("at", probe)
        ).otherwise(acc)

    powers = F.sequence(F.ceil(F.log2(F.size(sorted_array))), F.lit(0))
    initial = F.struct(F.lit(0).alias("at"), value.alias("value"))
    return F.aggregate(
        powers,
        initial,
        advance,
        lambda acc: F.get(sorted_array, acc["at"]) == acc["value"],
    )
