"""Line dedup: drop the lines that stand on too large a share of their site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.quality import bind, split_words
from cohortlab.llm.texts import Workspace

#: Hashes that stand for a page's text, and how many of the first of them find its near copies.
SKETCH, LEADS = 32, 4


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _digest(line: Column) -> Column:
    """Identify a line, white space at its ends aside. Spark looks strings up by hash, but not binaries."""
    return F.md5(F.regexp_replace(line, r"^\s+|\s+$", ""))


def _sketch(text: Column) -> Column:
    """Return the least hashes of a text's three-word runs; near copies share most of them."""
    runs = bind(split_words(text), lambda words: F.transform(
        words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))))
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, SKETCH)


def _distinct_pages(pages: DataFrame, workspace: Workspace, min_alike: float = 0.8) -> DataFrame:
    """Give near copies within a site one ``page``, from (site, body); returns (site, page, lines).

    Equal texts become one row. Of the texts that share one of their first
    hashes, the one with the least id is the model; a text that has
    ``min_alike`` of its sketch in common with a model counts as that page.
    """
    lines = F.array_distinct(F.transform(F.filter(_lines(F.col("body")), lambda x: x.rlike(r"\S")), _digest))
    lines = F.transform(lines, F.unhex)
    texts = workspace.store(pages.select("site", _sketch(F.col("body")).alias("sketch"), lines.alias("lines"))
                            .withColumn("id", F.xxhash64("sketch")).dropDuplicates(["site", "id"]))
    leads = texts.select("site", "id", F.explode(F.slice("sketch", 1, LEADS)).alias("lead"))
    models = workspace.store(leads.groupBy("site", "lead").agg(F.min("id").alias("model"), F.count("*").alias("n"))
                             .filter("n > 1").drop("n"))
    pairs = leads.join(models, ["site", "lead"]).filter("id <> model").select("site", "id", "model").distinct()
    sketches = texts.select("site", "id", "sketch")
    alike = F.size(F.array_intersect("sketch", "other")) >= min_alike * F.greatest(F.size("sketch"), F.size("other"))
    copies = pairs.join(sketches, ["site", "id"]) \
        .join(sketches.select("site", F.col("id").alias("model"), F.col("sketch").alias("other")), ["site", "model"]) \
        .filter(alike).groupBy("site", "id").agg(F.min("model").alias("model"))
    return workspace.store(texts.join(workspace.store(copies), ["site", "id"], "left")
                           .select("site", F.coalesce("model", "id").alias("page"), "lines"))


def _line_counts(pages: DataFrame, min_pages: int) -> DataFrame:
    """Count the distinct pages of each line that stands on ``min_pages`` of its site's at least."""
    return pages.select("site", "page", F.explode("lines").alias("line")).distinct() \
        .groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages)


def _by_site(lines: DataFrame) -> DataFrame:
    """Return the digests of each site's lines in one row.

    A site has at most (mean lines a page) / s lines that stand on more than
    a share s of its pages, so these fit one row.
    """
    return lines.groupBy("site").agg(F.collect_list(F.lower(F.hex("line"))).alias("__frequent"))


def _without(text: Column, frequent: Column) -> Column:
    """Return the text's lines that are not among the digests; all lines for null digests."""
    own = F.array_intersect(F.transform(_lines(text), _digest), frequent)
    return F.when(frequent.isNull(), _lines(text)).otherwise(bind(own, lambda found: F.when(
        F.size(found) == 0, _lines(text)).otherwise(
            F.filter(_lines(text), lambda x: ~F.array_contains(found, _digest(x))))))


def add_own_lines(docs: DataFrame, text: str = "text", max_share: float = 0.002, min_pages: int = 20) -> DataFrame:
    """Add ``own_text``: the text without the lines that recur all over the corpus.

    Such lines are page furniture, whatever their language: notices, menu
    entries, calls to subscribe. A line recurs if it stands on ``min_pages``
    texts and on more than ``max_share`` of all; copies and near copies count
    as one text, so a text that is only repeated as a whole keeps its lines.
    A null text stays null. All rows stay; an input column of the same name
    is replaced.
    """
    body = F.col(f"`{text}`")
    everywhere = F.lit("corpus")
    workspace = Workspace(docs.sparkSession)
    pages = _distinct_pages(docs.select(everywhere.alias("site"), F.coalesce(body, F.lit("")).alias("body")), workspace)
    n_pages = pages.select("page").distinct().count()
    frequent = workspace.store(_by_site(_line_counts(pages, min_pages).filter(F.col("n") > max_share * n_pages)))
    # One row of bounded size.
    joined = docs.withColumn("__site", everywhere) \
        .join(F.broadcast(frequent.withColumnRenamed("site", "__site")), "__site", "left")
    return joined.withColumn("own_text", F.array_join(_without(body, F.col("__frequent")), "\n")) \
        .drop("__site", "__frequent")


def drop_site_lines(docs: DataFrame, site: str | Column = "source", text: str = "text",
                    max_share: float = 0.01, min_pages: int = 5, count: bool = False) -> DataFrame:
    """Remove each line that more than ``max_share`` of its site's pages hold.

    ``site`` is a column or an expression such as the host of a URL. A line
    counts once a page and must stand on ``min_pages`` pages at least, so that
    small sites keep their texts. Copies and near copies count as one page, so
    a text that is only repeated as a whole keeps its lines. Blank lines stay, and so does the order of
    lines. A page may lose all its lines; it then has an empty text. Pages with
    a null site or a null text stay as they are. The columns are the input's;
    ``count`` adds ``n_lines`` and ``n_dropped``, in place of columns of these names.
    """
    site = F.col(f"`{site}`") if isinstance(site, str) else site
    body = F.col(f"`{text}`")
    workspace = Workspace(docs.sparkSession)
    pages = _distinct_pages(docs.select(site.alias("site"), F.coalesce(body, F.lit("")).alias("body"))
                            .filter("site is not null"), workspace)
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("n_pages"))
    frequent = workspace.store(_by_site(_line_counts(pages, min_pages).join(totals, "site")
                                        .filter(F.col("n") > max_share * F.col("n_pages"))))

    kept = [c for c in docs.columns if not count or c.lower() not in ("n_lines", "n_dropped")]
    joined = docs.select(*[F.col(f"`{c}`") for c in kept], site.alias("__site")) \
        .join(frequent.withColumnRenamed("site", "__site"), "__site", "left")
    cleaned = joined.withColumn("__rest", _without(body, F.col("__frequent")))
    n_lines = F.size(_lines(body))
    counts = [F.when(body.isNull(), 0).otherwise(n_lines).alias("n_lines"),
              F.when(body.isNull(), 0).otherwise(n_lines - F.size("__rest")).alias("n_dropped")]
    return cleaned.select(
        *[F.array_join("__rest", "\n").alias(c) if c == text else F.col(f"`{c}`") for c in kept],
        *counts[:2 * count])
