"""Line-first cleaning: drop lines that are no prose, and documents that lose too much text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Signs between the entries of menus and breadcrumbs.
SEPARATORS = "|»›•·→"

#: Phrases of page furniture, in lower case.
BOILERPLATE = ("cookie policy", "privacy policy", "terms of use", "terms of service", "all rights reserved",
               "enable javascript", "skip to content", "sign up for our newsletter", "click here to",
               "add to cart", "share on facebook", "back to top")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for each row and use it in several places, also in inner functions."""
    return F.transform(F.array(value), use).getItem(0)


def split_words(text: Column) -> Column:
    """Return the words between white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def count_of(text: Column, characters: str) -> Column:
    """Count the characters of a text that are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = 5) -> Column:
    """Count the words inside runs of ``window`` words that stand more than once in the text."""
    def hashes(w: Column) -> Column:
        last = F.size(w) - (window - 1)
        return F.when(last < 1, F.array().cast("array<long>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
            lambda i: F.xxhash64(*[F.try_element_at(w, i + k) for k in range(window)])))

    def again(runs: Column) -> Column:
        """Sort the runs, keep the places of those that equal a neighbour, and count what they cover."""
        same = bind(F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
                    lambda s: F.filter(s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"])
                                       | F.get(s, i + 1)["h"].eqNullSafe(x["h"])))
        places = F.sort_array(F.transform(same, lambda x: x["at"]))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(window), F.get(p, i + 1) - at)),
            F.lit(0), lambda total, n: total + n))

    return bind(bind(words, hashes), lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(again(runs)))


def is_prose(line: Column, max_marks: float = 0.15) -> Column:
    """Test a line against the punctuation, navigation and boilerplate rules.

    A line fails if over ``max_marks`` of its characters are punctuation or
    symbols, if it is a short fragment without a closing mark, if signs of a
    menu part its entries, or if a short line has a phrase of page furniture.
    """
    length = F.length(line)
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    short = length < 200
    fragment = (length < 25) & ~line.rlike(r"[.!?:;…。！？\"'”»)]\s*$")
    menu = count_of(line, SEPARATORS) >= 3
    furniture = short & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~((marks > max_marks * length) | fragment | menu | furniture)


def clean_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5, own_text: str | None = None) -> DataFrame:
    """Remove lines that fail a rule and say which documents keep enough text.

    Adds ``cleaned`` (the lines that pass, in order), ``lost`` (the share of the
    text's characters, white space aside, that went) and ``enough`` (at most
    ``max_loss`` went). Blank lines are dropped without counting. A null or
    blank text has an empty ``cleaned``, lost nothing and is not enough. All
    rows stay; result columns replace input columns of the same name.
    ``own_text`` names a column with the text less the lines that are known to
    be furniture (see ``site_lines.add_own_lines``); they count as lost.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    own = F.coalesce(F.col(f"`{own_text or text}`"), F.lit(""))
    kept = F.filter(F.split(own, "\n"), lambda x: x.rlike(r"\S") & is_prose(x))
    rows = docs.withColumn("cleaned", F.array_join(kept, "\n"))
    before, after = (F.length(F.translate(t, SPACES, "")) for t in (body, F.col("cleaned")))
    return rows.withColumn("lost", F.when(before == 0, 0.0).otherwise(1 - after / before)) \
        .withColumn("enough", (before > 0) & (F.col("lost") <= max_loss))


def text_measures(text: Column) -> dict[str, Column]:
    """Return counts that describe a whole text; a null text counts as empty."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
        "n_symbols": count_of(body, SYMBOLS).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }
