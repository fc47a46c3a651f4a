"""Alignment of two tokenizers: which tokens cover the same bytes, and which ids usually meet."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import Workspace, per_text
from cohortlab.operators.joins import sized_broadcast

#: How texts split into words before byte-pair merges, for vocabularies stored as ranks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts aligned at a time.
TEXTS_AT_ONCE = 200


class Tokenizer(NamedTuple):
    """Encodes texts, and knows the bytes of each token id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


def ranked_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level vocabulary of merge ranks; a space is put before each text."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens)


def piece_tokenizer(path: str) -> Tokenizer:
    """Load a SentencePiece model that itself puts a space before each text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    tokens = [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in zip(ids, model.id_to_piece(list(ids)), strict=True)]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), tokens)


def shared_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the places in ``a`` whose values ``b`` holds too; both rise strictly.

    Each interval of places [low, high) is divided at a shared value near its
    middle, found by bisection in ``b``, and both halves go on in the same way.
    All intervals of one depth are worked on together. An interval without a
    shared value ends there.
    """
    found = [np.zeros(0, np.int64)]
    while len(low := low[wide := low < high]):
        high = high[wide]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        todo, away = np.arange(len(low)), 0
        while len(todo):
            place = middle[todo] + away
            inside = (low[todo] <= place) & (place < high[todo])
            value = a[np.where(inside, place, 0)]
            hit = inside & (b[np.minimum(np.searchsorted(b, value), len(b) - 1)] == value)
            cut[todo[hit]] = place[hit]
            todo = todo[~hit]
            away = -away if away > 0 else 1 - away
            todo = todo[abs(away) <= high[todo] - low[todo] - (high[todo] - low[todo]) // 2]
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    return np.sort(np.concatenate(found))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Add up runs of values, each of which goes up to (not including) its end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


class Aligner:
    """Aligns the tokens of batches of texts; holds what is looked up for every token."""

    def __init__(self, a: Tokenizer, b: Tokenizer) -> None:
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in (a, b)]
        self.names = [[np.array([f"{i}{mark}" for i in range(len(side.tokens))], object) for mark in marks]
                      for side, marks in ((a, ",|"), (b, ",;"))]

    def _encode(self, texts: list[bytes | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of both sides; none for a text that either side doesn't give back byte for byte."""
        strings = [(t or b"").decode("utf-8", "replace") for t in texts]
        sides = self.a.encode(strings), self.b.encode(strings)
        for k, text in enumerate(texts):
            if not text or any(b"".join(map(s.tokens.__getitem__, ids[k])) != b" " + text
                               for s, ids in zip((self.a, self.b), sides, strict=True)):
                sides[0][k] = sides[1][k] = []
        return sides

    def align(self, texts: list[bytes | None]) -> tuple[list, ...]:
        """Return the columns that ``align_tokens`` adds."""
        encoded = self._encode(texts)
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in encoded]
        last = [np.cumsum([len(x) for x in side]) for side in encoded]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids, strict=True)]
        some = np.diff(last[0], prepend=0) > 0
        cuts = shared_ends(*ends, np.concatenate([[0], last[0][:-1]])[some], last[0][some] - 1)
        cuts = np.sort(np.concatenate([cuts, last[0][some] - 1]))
        # groups: where each ends, its tokens on either side, and the text it belongs to
        stop = [cuts + 1, np.searchsorted(ends[1], ends[0][cuts]) + 1]
        count = [np.diff(s, prepend=0) for s in stop]
        text_stop = np.searchsorted(stop[0], last[0], "right")
        links = count[0] * count[1]
        return (*[np.diff(x, prepend=0) for x in (*last, text_stop)], _sums(links, text_stop),
                self._written(ids, stop, count, last), *self._pairs(ids, count, text_stop))

    def _written(self, ids: list, stop: list, count: list, last: list) -> list[str]:
        """Write each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(ids[0]) + len(ids[1]), object)
        before = [np.repeat(stop[1] - count[1], count[0]), np.repeat(stop[0], count[1])]
        for names, i, end, others in zip(self.names, ids, stop, before, strict=True):
            words = names[0][i]
            words[end - 1] = names[1][i[end - 1]]
            out[np.arange(len(i)) + others] = words
        edges = [0, *(last[0] + last[1]).tolist()]
        return ["".join(out[s:e].tolist())[:-1] for s, e in zip(edges, edges[1:], strict=False)]

    def _pairs(self, ids: list, count: list, text_stop: np.ndarray) -> tuple[list, list]:
        """List each text's distinct pairs of linked ids, and how many links each has."""
        weights = [np.ones(len(i), np.int64) for i in ids]
        if len(count[0]) and (count[0] * count[1]).max() > 10_000:  # repeats first, so that few are left to pair
            for k in (0, 1):
                group = np.repeat(np.arange(len(count[k])), count[k])
                width = len(self.sizes[k])
                both, weights[k] = np.unique(group * width + ids[k], return_counts=True)
                ids[k], count[k] = both % width, np.bincount(both // width, minlength=len(count[k]))
        meets = np.repeat(count[1], count[0])
        first = np.repeat(np.cumsum(count[1]) - count[1], count[0])
        at_a = np.repeat(np.arange(len(ids[0])), meets)
        at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(meets) - meets - first, meets)
        width = len(self.sizes[0]) * len(self.sizes[1])
        text = np.repeat(np.repeat(np.arange(len(text_stop)), np.diff(text_stop, prepend=0)), count[0] * count[1])
        pair = text * width + ids[0][at_a] * len(self.sizes[1]) + ids[1][at_b]
        order = np.argsort(pair)
        pair, times = pair[order], (weights[0][at_a] * weights[1][at_b])[order]
        new = np.flatnonzero(np.diff(pair, prepend=-1))
        times = np.add.reduceat(times, new) if len(new) else times
        edges = np.searchsorted(pair[new], np.arange(1, len(text_stop)) * width)
        return np.split(pair[new] % width, edges), np.split(times, edges)


def align_tokens(docs: DataFrame, a: str, b: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Group the tokens of two tokenizers that cover the same bytes of a text.

    ``a`` is the path of a rank file, ``b`` that of a SentencePiece model; both
    must lie there on every worker. Groups end wherever tokens of both sides
    end at the same byte. Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs
    of tokens in a group), ``groups`` (the ids, as ``a1,a2|b1;a3|b2,b3``),
    ``pairs`` (distinct linked ids, as a's id times b's vocabulary size plus b's
    id) and ``times`` (the links of each). Strings of special tokens are plain
    text. Null and empty texts, and texts that either side doesn't give back
    byte for byte, have no tokens: zeros, an empty string and no pairs. Every
    row stays, repeated ones too.
    """
    def start():
        return Aligner(ranked_tokenizer(a), piece_tokenizer(b)).align

    return per_text(docs, text, "n_a long, n_b long, n_groups long, n_links long, groups string, "
                    "pairs array<long>, times array<long>", start, keep, TEXTS_AT_ONCE)


def count_agreement(aligned: DataFrame, b_size: int, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Replace ``pairs`` and ``times`` by how usual a text's links are in the corpus.

    A pair of ids counts once for each row that links it. ``count_sum`` adds up
    the counts over a row's links; ``n_best`` counts the links whose pair is the
    commonest (or as common) of all with the same id of side a. ``b_size`` is the
    size of b's vocabulary. The table of pairs is broadcast up to a number of rows, and shuffled beyond.
    """
    workspace = Workspace(aligned.sparkSession)
    rows = workspace.store(aligned.withColumn("__row", F.monotonically_increasing_id()))
    counts = workspace.store(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    token = F.floor(F.col("pair") / b_size)
    best = workspace.store(counts.groupBy(token.alias("token")).agg(F.max("n").alias("most")))
    marked = workspace.store(counts.join(best, token == F.col("token"))
                             .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    links = rows.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")) \
        .select("__row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    totals = links.join(sized_broadcast(marked, max_broadcast_rows), "pair").groupBy("__row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.drop("pairs", "times", "n_best", "count_sum").join(totals, "__row", "left").drop("__row") \
        .fillna(0, ["n_best", "count_sum"])
