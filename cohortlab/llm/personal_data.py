"""Personal data: fixed formats, and identifiers found by the contexts that known ones stand in."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.quality import bind
from cohortlab.llm.texts import Workspace
from cohortlab.operators.joins import sized_broadcast

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_MAIL = r"[A-Za-z0-9._%+-]"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Test the Luhn sum: every second digit from the right doubled, digits of the result added."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substr(F.reverse(_digits(value)), at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(_digits(value))), F.lit(0), add) % 10 == 0


class Kind(NamedTuple):
    """A kind of identifier: a Java pattern, a sign that every match holds, and a test of matches."""

    name: str
    pattern: str
    sign: str
    valid: object = None


#: Possessive quantifiers and the look-behinds match the same as plain ones would, in linear time.
KINDS = (
    Kind("email", rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         lambda v: F.when(F.length(_digits(v)).between(13, 19), _passes_luhn(v)).otherwise(False)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: F.length(_digits(v)).between(9, 15)),
)

#: What may be an identifier of any other kind: 6 or more letters, digits, - and _, a digit among them.
TOKEN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
OTHER = "id"
#: Tables of contexts are broadcast up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 1_000_000

_SPAN = "array<struct<kind: int, start: long, end: long, value: string, context: string>>"


def _context(before: Column) -> Column:
    """Return up to two words before a place, in lower case, with all digits alike."""
    near = F.regexp_extract(F.right(before, F.lit(60)), r"((?:\S+\s+)?\S+)\s*[\"'(\[]?$", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(near, "[0-9]+", "0"), r"\s+", " "))


def find_pattern(text: Column, number: int, kind: Kind) -> Column:
    """Return the matches of one pattern with their places in code points and their contexts.

    Splitting a text at the matches and adding up the lengths of all pieces
    gives the places, which no built-in function returns.
    """
    def locate(found: Column) -> Column:
        def place(pieces: Column) -> Column:
            def add(state: Column, at: Column) -> Column:
                start = state["end"] + F.length(F.get(pieces, at))
                end = start + F.length(F.get(found, at))
                span = F.struct(F.lit(number).alias("kind"), start.alias("start"), end.alias("end"),
                                F.get(found, at).alias("value"), _context(F.get(pieces, at)).alias("context"))
                return F.struct(end.alias("end"), F.array_append(state["spans"], span).alias("spans"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(
                F.lit(0).cast("long").alias("end"), F.array().cast(_SPAN).alias("spans")), add)["spans"]
        return F.when(F.size(found) == 0, F.array().cast(_SPAN)).otherwise(
            bind(F.split(text, kind.pattern, -1), place))

    spans = bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), locate)
    if kind.valid:
        spans = F.filter(spans, lambda s: kind.valid(s["value"]))
    return F.when(F.contains(text, F.lit(kind.sign)), spans).otherwise(F.array().cast(_SPAN)) if kind.sign else spans


def _is_secret(span: Column) -> Column:
    """Tell long random strings that follow an assignment or a label, such as keys and tokens."""
    return (F.length(span["value"]) >= 20) & span["context"].rlike("[=:]$") \
        & span["value"].rlike("(?:[0-9]+[A-Za-z_-]+){3}")


def before_identifiers(docs: DataFrame, text: str, contexts: DataFrame, min_share: float, workspace: Workspace) -> DataFrame:
    """Keep the contexts that mostly stand before identifiers, by all their places in the texts.

    ``contexts`` hold ``context`` and ``places``, how often it precedes what may
    be an identifier. A context that precedes anything else more often, such as
    a common word, is no sign of one.
    """
    words = F.split(F.lower(F.regexp_replace(F.concat(F.lit(" "), F.trim(F.col(f"`{text}`"))), "[0-9]+", "0")), r"\s+")
    near = docs.select(bind(words, lambda w: F.arrays_zip(
        w.alias("first"), F.slice(w, 2, F.size(w)).alias("last"), F.slice(w, 3, F.size(w)).alias("next"))).alias("near")) \
        .select(F.explode("near").alias("near")).select("near.*").toDF("first", "last", "next").where("next <> ''")
    every = near.select(F.explode(F.array("last", F.concat_ws(" ", "first", "last"))).alias("context")) \
        .join(sized_broadcast(contexts.select("context"), BROADCAST_ROWS), "context").groupBy("context").agg(F.count("*").alias("all"))
    return contexts.join(workspace.store(every), "context", "left") \
        .where(F.col("all").isNull() | (F.col("places") >= min_share * F.col("all"))).select("context")


def score_contexts(edges: DataFrame, workspace: Workspace, rounds: int = 3, min_seeds: int = 5,
                   min_trust: float = 0.8) -> DataFrame:
    """Score the contexts of identifiers by what stands in them, and return (context, trust).

    ``edges`` link contexts to the values seen there; ``seed`` marks values of a
    known format, which are certain. A context is trusted as far as its values
    are, over one more than their number; contexts with under ``min_seeds``
    seeds stay out. A value is trusted if any of its contexts is (noisy-or).
    Each round passes trust on from values to contexts and back, and values in
    a context trusted to ``min_trust`` are seeds of the next round. A context of
    one word says less than one of two, so only seeds count for it and it passes
    trust on only once it is trusted to ``min_trust``. Scores are aggregated and
    stored before they are joined, so a context with very many values is split
    over tasks.
    """
    general = ~F.contains("context", F.lit(" "))
    edges = edges.withColumn("value_trust", F.col("seed").cast("double")).withColumn("found", F.col("seed"))
    for step in range(rounds):
        counted = F.when(general & ~F.col("found"), 0.0).otherwise(F.col("value_trust"))
        contexts = workspace.store(edges.groupBy("context").agg(
            (F.sum(counted) / (F.count("*") + 1)).alias("trust"), F.sum(F.col("found").cast("int")).alias("n"))
            .filter(F.col("n") >= min_seeds).select("context", "trust"))
        if step == rounds - 1:
            return contexts
        sure = F.col("trust") >= min_trust
        values = workspace.store(edges.filter("not seed").join(contexts.filter(~general | sure), "context")
                                 .groupBy("value").agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("passed"),
                                                       F.max(sure).alias("sure")))
        edges = edges.join(values, "value", "left").select(
            "context", "value", "seed",
            F.when(F.col("seed"), 1.0).otherwise(F.coalesce("passed", F.lit(0.0))).alias("value_trust"),
            (F.col("seed") | F.coalesce("sure", F.lit(False))).alias("found"))


def find_personal_data(docs: DataFrame, text: str = "text", min_trust: float = 0.8, rounds: int = 3,
                       min_seeds: int = 5, min_share: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: all personal data of a text, with kind, start, end and value.

    Addresses, card and phone numbers of a fixed format are found everywhere.
    They are also seeds, and so are long random strings after ``=`` or ``:``. The
    two words and the one word before a seed become patterns, if at least
    ``min_share`` of their places in all texts are before what may be an
    identifier. A pattern trusted to ``min_trust`` turns the identifiers that it
    precedes into spans of kind ``id``. Such spans never overlap the others. Places are code points
    with the end exclusive. Null and empty texts have no spans. Every row stays;
    ``keep`` names the input columns to return (all by default).
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "spans"]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = F.concat(*[find_pattern(F.col("body"), k, kind) for k, kind in enumerate(KINDS)])
    other = find_pattern(F.col("body"), len(KINDS), Kind(OTHER, TOKEN, ""))
    workspace = Workspace(docs.sparkSession)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), body.alias("body")) \
        .select("row", known.alias("known"), other.alias("other"))
    apart = F.filter("other", lambda o: ~F.exists("known", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    rows = workspace.store(found.select("row", "known", apart.alias("other"), F.monotonically_increasing_id().alias("at")))

    contexts = F.array_distinct(F.array("span.context", F.substring_index("span.context", " ", -1)))
    spans = rows.select("at", F.explode(F.concat("known", "other")).alias("span")) \
        .select("at", "span.kind", "span.start", "span.end", "span.value", _is_secret(F.col("span")).alias("secret"),
                F.explode(contexts).alias("context")) \
        .filter("context <> ''")
    seed = (F.col("kind") < len(KINDS)) | F.col("secret")
    edges = workspace.store(spans.groupBy("context", "value").agg(F.max(seed).alias("seed"), F.count("*").alias("places")))
    common = workspace.store(edges.groupBy("context").agg(F.sum("places").alias("places"), F.count("*").alias("values"))
                             .where(F.col("values") >= min_seeds).select("context", "places"))
    signs = workspace.store(before_identifiers(docs, text, common, min_share, workspace))
    edges = workspace.store(edges.drop("places").join(signs, "context"))
    trusted = score_contexts(edges, workspace, rounds, min_seeds, min_trust).filter(F.col("trust") >= min_trust)
    new = spans.filter(F.col("kind") == len(KINDS)).join(workspace.store(trusted.select("context")), "context") \
        .groupBy("at").agg(F.collect_set(F.struct("kind", "start", "end", "value")).alias("new"))
    plain = F.transform("known", lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"]))
    every = F.array_sort(F.concat(plain, F.coalesce("new", F.array().cast(
        "array<struct<kind: int, start: long, end: long, value: string>>"))))
    names = F.array(*[F.lit(k.name) for k in KINDS], F.lit(OTHER))
    return rows.join(workspace.store(new), "at", "left").select("row.*", F.transform(every, lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["value"].alias("value"))).alias("spans"))
