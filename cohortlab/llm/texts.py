"""Shared helpers: words of a text, text-by-text mapping, and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.session import checkpoint_dir

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_FOLD = bytes(b if b in _WORD_BYTES else 0x20
              for b in (c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)))


def fold(text: bytes | None) -> bytes:
    """Lower-case A-Z and blank all other ASCII but digits and letters, byte for byte.

    Byte positions stay as they are, and letters beyond ASCII are left alone.
    A null text counts as empty.
    """
    return (text or b"").translate(_FOLD)


def words(text: bytes | None) -> list[bytes]:
    """Return the runs of letters, digits and non-ASCII characters of a UTF-8 text."""
    return fold(text).split()


def _split(batches: Iterator[pa.RecordBatch], rows: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = rows or batch.num_rows or 1
        yield from (batch.slice(at, step) for at in range(0, batch.num_rows, step))


def per_text(df: DataFrame, text: str, results: str,
             start: Callable[[], Callable[[list[bytes | None]], Sequence[list]]],
             keep: Sequence[str] | None = None, rows_at_once: int | None = None) -> DataFrame:
    """Add result columns computed from one text column, one output row per input row.

    ``start`` runs once in each task and returns the function that turns a
    batch of UTF-8 texts into one list per result column. ``results`` is their
    DDL. ``keep`` names the input columns to carry along (all by default);
    a result column replaces a kept column of the same name. ``rows_at_once``
    bounds the texts of a batch, for results much larger than their texts.
    """
    added = StructType.fromDDL(results)
    replaced = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in replaced]
    columns = [F.col(f"`{c}`") for c in kept]
    if text in kept:
        at = kept.index(text)
    else:
        at = len(kept)
        columns.append(F.col(f"`{text}`"))
    rows = df.select(*columns)
    schema = StructType(rows.schema.fields[:len(kept)] + added.fields)
    n_kept, names = len(kept), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, types = start(), to_arrow_schema(added).types
        for batch in _split(batches, rows_at_once):
            found = work(batch.column(at).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n_kept] + [pa.array(v, t) for v, t in zip(found, types, strict=True)],
                names=names)

    return rows.mapInArrow(run, schema)


class Workspace:
    """Tables that one operator writes to the shared checkpoint folder and reads again.

    A stored table cuts the lineage, so a lost executor costs no recomputation
    of earlier steps, and each step runs once however often it is read.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
