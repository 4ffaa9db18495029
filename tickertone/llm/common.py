"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.session import run_folder

SAMPLE_STEPS = 1 << 30


def id_fold(column: str, folds: int) -> Column:
    """The fold of an id: CRC-32 of its text, modulo ``folds``. Null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def bounded_sample(frame: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows chosen by a hash of ``keys``, or all rows when there are no more than that.

    Only for fitting models: the choice repeats exactly when a task is run again.
    """
    total = frame.count()
    if total <= rows:
        return frame
    return frame.where(F.pmod(F.xxhash64(*keys), F.lit(SAMPLE_STEPS)) < int(SAMPLE_STEPS * rows / total))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared work folder and read back.

    Later steps read the files, so a lost executor repeats none of the work before them.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def map_rows(frame: DataFrame, schema: str, columns: Callable[..., dict | None],
             setup: Callable | None = None) -> DataFrame:
    """``mapInArrow`` for a function that turns a batch into a dict of output columns, or None for no rows.

    What ``setup`` returns, made once per task, is the function's second argument.
    """
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = (setup(),) if setup else ()
        for batch in batches:
            out = columns(batch, *state) if batch.num_rows else None
            if out is not None:
                yield pa.RecordBatch.from_arrays([_column(out[f.name], f.type) for f in arrow], schema=arrow)

    return frame.mapInArrow(run, schema)


def _column(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(T.StructType.fromDDL(ddl))


class Remembered(dict):
    """Values of a function of one word; starts afresh when it holds ``most`` words, so memory stays bounded."""

    def __init__(self, function: Callable, most: int = 250_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.function(word)
        return value


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """Texts of a batch; a null text counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of the texts of a batch; a null text counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
