"""Shared pieces of the corpus operators: reading text as bytes, walking Arrow
batches in bounded chunks, and per-worker tables of distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.sources.tables import read_table

#: Text handled at once inside a task; larger texts are handled one by one.
CHUNK_BYTES = 4 << 20
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 18


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def row_ranges(column: pa.Array) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of runs of texts, lists or structs led by one that hold about CHUNK_BYTES each."""
    if pa.types.is_struct(column.type):
        column = column.field(0)
    sizes = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
    ends = np.cumsum(np.asarray(sizes.fill_null(0)).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1).tolist(), len(column)]
    yield from ((lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]) if hi > lo)


def text_chunks(texts: pa.Array, binary: bool = False) -> Iterator[list]:
    """The texts (null as empty) as lists of about CHUNK_BYTES each."""
    if binary:
        texts = texts.cast(pa.binary())
    for lo, n in row_ranges(texts):
        yield texts.slice(lo, n).fill_null(b"" if binary else "").to_pylist()


def add_arrow_columns(df: DataFrame, column: str, ddl: str,
                      make: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Append the columns of ``ddl``, computed from ``column`` a few MB at a time.

    ``make`` runs once per task and returns the function from the column's
    array to the new arrays. Columns that ``df`` has under the new names are
    replaced.
    """
    new = df.sparkSession.createDataFrame([], ddl).schema
    kept = [c for c in df.columns if c.lower() not in {f.name.lower() for f in new}]
    source = df.select(F.col(column).alias("__input"), *[F.col(f"`{c}`") for c in kept])
    schema = type(new)([*source.schema.fields[1:], *new.fields])
    names = schema.names

    def run(batches):
        compute = make()
        for batch in batches:
            for lo, n in row_ranges(batch.column(0)):
                part = batch.slice(lo, n)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *compute(part.column(0))], names=names)

    return source.mapInArrow(run, schema)


class WordRows(dict):
    """Row numbers of distinct words in order of arrival.

    ``rows(words)`` numbers a list of words; words seen for the first time are
    left for ``take_new``, and the caller adds their rows to its own columns.
    Once ``full``, the caller starts afresh, so memory stays bounded.
    """

    def __init__(self) -> None:
        self.new: list = []
        self.letters = 0

    def __missing__(self, word):
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def rows(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_new(self) -> list:
        new, self.new = self.new, []
        self.letters += sum(map(len, new))
        return new

    def full(self) -> bool:
        return len(self) > REMEMBERED_WORDS or self.letters > 64 * REMEMBERED_WORDS


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
