"""Toxicity: sentence scores, learned from document labels and combined by noisy-or."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import fold, per_text

#: Like ``fold``, but marks that end a sentence become line breaks.
_ENDS = bytes.maketrans(b".!?\r", b"\n\n\n\n")


#: Shortest beginning of a word that is a feature of its own, in bytes.
STEM = 4


def sentences(text: bytes | None) -> list[bytes]:
    """Split a text at full stops, exclamation and question marks, and line breaks."""
    return (text or b"").translate(_ENDS).split(b"\n")


def word_features(word: bytes) -> list[bytes]:
    """Return the word and its beginnings of 4 to 7 bytes, which stand for inflected forms."""
    return [word, *(word[:n] + b"*" for n in range(STEM, min(len(word), STEM + 4)))]


class ToxicityModel:
    """Weights of words and word beginnings, and the bias, of a sentence's log-odds."""

    def __init__(self, weights: dict[bytes, float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        self.starts = {w.rstrip(b"*")[:STEM] for w in weights}

    def sentence(self, folded: bytes) -> float:
        """Score a folded sentence; one without any weighted feature is harmless."""
        starts = self.starts
        features = {f for w in folded.split() if w[:STEM] in starts for f in word_features(w)}
        known = [self.weights[f] for f in features if f in self.weights]
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.bias + sum(known))))) if known else 0.0

    def document(self, text: bytes | None) -> tuple[float, list[dict]]:
        """Return the chance that any sentence is toxic, and the sentences likelier toxic than not."""
        harmless, found = 1.0, []
        for number, sentence in enumerate(sentences(text)):
            score = self.sentence(fold(sentence))
            harmless *= 1 - score
            if score > 0.5:
                found.append(dict(number=number, text=sentence.strip(), score=score))
        return 1 - harmless, found


def fit(texts: Sequence[bytes], toxic: Sequence[int], max_features: int = 2000, steps: int = 600,
        rate: float = 0.1, decay: float = 1e-5) -> ToxicityModel:
    """Fit weights so that the noisy-or of a document's sentences predicts its label.

    Only features that toxic documents have more often than chance explains, the
    ``max_features`` most telling ones at most, get a weight. A document of which
    more than half the sentences stood in earlier ones is a copy and teaches nothing.
    Without documents of both labels the model finds nothing toxic.
    """
    split, labels, seen = [], [], set()
    for text, label in zip(texts, toxic, strict=True):
        parts = {p for s in sentences(text) if (p := fold(s).strip())}
        if 2 * len(parts & seen) <= len(parts):
            split.append(sorted(parts))
            labels.append(label)
        seen |= parts
    labels = np.array(labels, float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel({}, -10.0)
    counts = {0: Counter(), 1: Counter()}
    for parts, label in zip(split, labels, strict=True):
        counts[label].update({f for w in set(b" ".join(parts).split()) for f in word_features(w)})
    totals = {k: (labels == k).sum() for k in (0, 1)}

    def association(word: bytes) -> float:
        """Chi-squared of the word's presence and the label."""
        a, b = counts[1][word], counts[0][word]
        c, d = totals[1] - a, totals[0] - b
        return len(labels) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * totals[0] * totals[1] or 1)

    vocabulary = counts[0].keys() | counts[1].keys()
    by_chance = 2 * math.log(len(vocabulary) + 1)
    telling = [(-association(w), w) for w in vocabulary
               if counts[1][w] * totals[0] > counts[0][w] * totals[1] and association(w) > by_chance]
    chosen = [w for _, w in sorted(telling)[:max_features]]
    index = {w: k for k, w in enumerate(chosen)}

    words, sentence_of, document_of = [], [], []
    for document, parts in enumerate(split):
        for part in parts:
            if known := {index[f] for w in part.split() for f in word_features(w) if f in index}:
                words += known
                sentence_of += [len(document_of)] * len(known)
                document_of.append(document)
    words, sentence_of, document_of = (np.array(x, np.int64) for x in (words, sentence_of, document_of))
    theta = np.zeros(len(chosen) + 1)
    theta[-1] = -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        scores = theta[-1] + np.bincount(sentence_of, theta[words], len(document_of))
        chance = np.clip(1 / (1 + np.exp(-np.clip(scores, -30, 30))), 1e-9, 1 - 1e-9)
        harmless = np.exp(np.bincount(document_of, np.log1p(-chance), len(labels)))
        pull = np.where(labels == 1, -harmless / np.maximum(1 - harmless, 1e-6), 1.0)
        slope = pull[document_of] * chance
        gradient = np.append(np.bincount(words, slope[sentence_of], len(chosen)), slope.sum()) / len(labels)
        gradient[:-1] += decay * theta[:-1]
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(chosen, theta[:-1].tolist(), strict=True)), float(theta[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_docs: int = 6000, max_chars: int = 20_000) -> ToxicityModel:
    """Learn a model from labelled documents.

    About ``max_docs`` labelled documents, half of them toxic if there are so
    many, of at most ``max_chars`` characters are read to fit the model; a
    checksum of the id picks them. A label counts once for each id, as toxic if
    rows disagree; null ids, labels and texts teach nothing.
    """
    known = labels.groupBy(F.col(f"`{doc_id}`").alias("id")).agg(F.max(f"`{label}`").alias("toxic")) \
        .filter("id is not null and toxic in (0, 1)")
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, max_docs / 2 / max(1, sizes.get(1, 0))) \
        .otherwise(max_docs / 2 / max(1, sizes.get(0, 0)))
    picked = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")) \
        .filter(F.length("text") <= max_chars).join(F.broadcast(picked), "id") \
        .groupBy("id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic")).orderBy("id").toPandas()
    return fit([t.encode() for t in rows["text"]], rows["toxic"].astype(int).tolist())


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Drop documents that score ``threshold`` or more; all others stay with the input's columns."""
    scored = per_text(docs, text, "__toxicity double",
                      lambda: lambda texts: [[model.document(t)[0] for t in texts]])
    return scored.filter(F.col("__toxicity") < threshold).drop("__toxicity")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score``, the chance that any sentence of a text is toxic, and ``offending``.

    ``offending`` lists the sentences (number from 0, text, score) likelier
    toxic than not. Null and empty texts score 0 and have none.
    """
    def start():
        return lambda texts: list(zip(*map(model.document, texts), strict=True)) or [[], []]

    return per_text(docs, text, "score double, offending array<struct<number: long, text: string, score: double>>",
                    start, keep)
