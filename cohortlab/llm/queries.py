"""Ready-made reports over a folder of tables: documents, benchmark, labels and conversations.

Each takes a session and the folder and covers every row and every whole text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (chat, decontamination, language, licenses, merkle, mixing, near_duplicates, personal_data,
                           quality, shingle_join, site_lines, token_alignment, toxicity)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the folder's tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _joined(values: Column) -> Column:
    """Join distinct sorted strings by commas."""
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, and where the first and last name stands."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        _joined(F.col("phrases.label")).alias("base_labels"),
        _joined(F.concat("phrases.label", "spans.label")).alias("labels"), "score", "spans")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal data by kind and list all its spans as kind:start:end."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"), keep=["doc_id"])
    kinds = [k.name for k in personal_data.KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the group of near copies that each document belongs to by its least doc_id."""
    found = near_duplicates.add_component(read(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words of each document that repeat benchmark items, and which items."""
    found = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents without the lines that recur over their source, and how many went."""
    return site_lines.drop_site_lines(read(spark, data_dir, "documents"), count=True)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's text and say whether it passes the quality rules."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = quality.clean_lines(site_lines.add_own_lines(docs), own_text="own_text")
    measured = cleaned.select(
        "doc_id", "lost", "enough", quality.bind(quality.split_words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            quality.repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        *[c.alias(name) for name, c in quality.text_measures(F.col("text")).items()])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select("doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
                           "lost", "enough") \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & F.col("enough")).alias("kept"), "lost")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say how many words of each document a mix of all sources takes; sources weigh 1, 2, 3 in turn."""
    docs = read(spark, data_dir, "documents")
    return take_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Mix documents by their sources' weights, preferring texts with few symbols and digits.

    Every document stays, with ``doc_id``, ``source``, the columns in ``keep`` and its mix figures.
    """
    text = F.coalesce("text", F.lit(""))
    plain = 1 - quality.count_of(text, quality.SYMBOLS + "0123456789") / F.greatest(F.length(text), F.lit(1))
    measured = docs.select("doc_id", "source", *keep, F.size(quality.split_words(F.col("text"))).alias("words"),
                           plain.alias("plain"))
    return mixing.mix_sources(measured, F.col("words"), quality=F.col("plain"), weight=F.col("place") % 3 + 1) \
        .drop("words", "plain")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model that never saw a third of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    test = language.held_out(F.col("doc_id"), 3, 1)
    model = toxicity.learn_toxicity(docs, labels.filter(~test))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                         F.size("offending").cast("long").alias("n_offending"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters that never saw a quarter of the documents."""
    docs = read(spark, data_dir, "documents")
    test = language.held_out(F.col("doc_id"), 4, 2)
    filters = language.learn_languages(docs.filter(~test))
    return language.identify_language(docs, filters, keep=["doc_id"]) \
        .select("doc_id", test.alias("held_out"), "lang_pred", "score")


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and digest turns and learned text."""
    found = chat.read_turns(chat.format_conversations(turns))
    whole = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(whole, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "rewrites_history")


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove each document's place in a Merkle manifest, and show that changed texts fail.

    In a fifth of the documents, told by a checksum of their id, the text is
    lower-cased before it is checked against the manifest.
    """
    docs = read(spark, data_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def leaf(text: Column) -> Column:
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(
        changed & F.col("text").rlike("[A-Z]"), leaf(F.translate("text", upper, upper.lower()))).alias("claimed"))
    manifest = merkle.build_manifest(rows.withColumn("claimed", F.coalesce("claimed", "leaf")))
    subroots = manifest.nodes.filter("tree = -1 and level = 0").select(F.col("place").alias("tree"), F.col("digest").alias("subroot"))
    proven = merkle.prove_rows(manifest.leaves, manifest, claimed="claimed")
    return proven.join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))


def alignment_report(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align two tokenizers over each document and say how usual its links are in the corpus.

    ``tokenizers`` is the folder of their files, by default what TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = f"{folder}/piece_bpe_32k.model"
    aligned = token_alignment.align_tokens(read(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken", pieces,
                                           keep=["doc_id"])
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    digested = aligned.withColumn("groups_sha256", digest).drop("groups")
    counted = token_alignment.count_agreement(digested, len(token_alignment.piece_tokenizer(pieces).tokens))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the group of similar texts that each document belongs to by its least doc_id."""
    return shingle_join.join_similar(read(spark, data_dir, "documents"), keep=["doc_id"]) \
        .select("doc_id", "n_shingles", "component_id")
