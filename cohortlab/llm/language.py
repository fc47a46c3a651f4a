"""Language identification by Bloom filters that hold a set of languages for each n-gram."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.texts import per_text

UNKNOWN = "und"
MAX_LANGUAGES = 64
_NO_LETTERS = re.compile(r"[\W\d_]+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def gram_hashes(text: bytes | None) -> np.ndarray:
    """Hash every run of three characters of a text, with words parted by one space.

    A text without letters gives none.
    """
    letters = _NO_LETTERS.sub(" ", (text or b"").decode("utf-8", "replace").lower()).strip()
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.uint64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    mixed = codes[:-2] * _FACTORS[0] + codes[1:-1] * _FACTORS[1] + codes[2:] * _FACTORS[2]
    return (mixed ^ (mixed >> np.uint64(29))) * _FACTORS[1]


class LanguageFilters:
    """Bloom filters of all languages, sliced by bit: one slot holds a bit for each language.

    The slots of an n-gram, combined by AND, are the languages that have it.
    """

    def __init__(self, languages: Sequence[str], grams: np.ndarray, owners: np.ndarray,
                 hashes: int = 3) -> None:
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"at most {MAX_LANGUAGES} languages fit the filters")
        self.languages, self.hashes = list(languages), hashes
        self.bits = max(12, int(8 * len(grams)).bit_length())
        self.slots = np.zeros(1 << self.bits, np.uint64)
        for slot in self._slots(grams):
            np.bitwise_or.at(self.slots, slot, np.uint64(1) << owners.astype(np.uint64))
        full = np.array([self._has(self.slots, k).mean() for k in range(len(languages))])
        self.chance = full ** hashes

    def _slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(self.hashes):
            yield ((grams * _FACTORS[k]) >> np.uint64(64 - self.bits)).astype(np.int64)

    @staticmethod
    def _has(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks >> np.uint64(language)) & np.uint64(1)

    def identify(self, text: bytes | None) -> tuple[str, float]:
        """Return the language that has most n-grams of the text, and its share among all languages'.

        Counts are corrected for the n-grams that a filter holds by chance.
        """
        grams = gram_hashes(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        masks = np.bitwise_and.reduce([self.slots[slot] for slot in self._slots(grams)])
        found = np.array([self._has(masks, k).sum() for k in range(len(self.languages))], float)
        real = np.clip((found - len(grams) * self.chance) / (1 - self.chance), 0, None)
        best = int(real.argmax())
        return self.languages[best], float(real[best] / real.sum()) if real.sum() else 0.0


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text", max_docs: int = 2000,
                    min_share: float = 0.02) -> LanguageFilters:
    """Learn the filters from texts of known language.

    About ``max_docs`` documents of each language, picked by a hash of the text,
    are read. An n-gram belongs to a language when ``min_share`` of them have
    it, so a language has at most (mean n-grams a text) / ``min_share``. Null
    languages and texts teach nothing.
    """
    known = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")) \
        .filter("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES + 1).collect()}
    if not sizes:
        return LanguageFilters([], np.empty(0, np.uint64), np.empty(0, np.uint64))
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / n))])
    picked = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * part[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each: dict[str, list[np.ndarray]] = {}
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                   strict=True):
                each.setdefault(name, []).append(np.unique(gram_hashes(value)))
            for name, grams in each.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"])

    least = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, max(2.0 if n > 20 else 1.0, min_share * min(n, max_docs)))])
    found = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram") \
        .agg(F.sum("n").alias("n")).filter(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toPandas()
    languages = list(sizes)
    return LanguageFilters(languages, found["gram"].to_numpy(np.int64).view(np.uint64),
                           found["lang"].map(languages.index).to_numpy(np.uint64))


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text",
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    A null text, or one without letters, gives ``und`` and 0. If no n-gram is
    known, or several languages are level, the one with most documents wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def start():
        identify = shared.value.identify
        return lambda texts: list(zip(*map(identify, texts), strict=True)) or [[], []]

    return per_text(docs, text, "lang_pred string, score double", start, keep)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Tell the rows set aside for testing: one part of the ids by checksum. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
