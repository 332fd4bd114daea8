"""Helpers shared by the corpus operators: Arrow column passes and text splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postingflow.session import scratch_path, ship_package

#: Rows of a batch that are worked on and returned at a time, so that a task never holds a large batch's results.
SLICE_ROWS = 1000


def add_columns(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """``df`` with the columns of ``schema`` added by one Arrow pass.

    ``make()`` runs once per task and returns a function from a record batch
    to the new columns, in schema order.  Columns of ``df`` that carry a new
    column's name are replaced.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(schema)
    kept = df.drop(*added.names)
    out = StructType(kept.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for whole in batches:
            for start in range(0, max(1, len(whole)), SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                old = [batch.column(i) for i, n in enumerate(batch.schema.names) if n not in added.names]
                yield pa.RecordBatch.from_arrays(old + work(batch), names=out.names)

    return df.mapInArrow(run, out)


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again: smaller than a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8 bytes; none for null."""
    return text.encode().lower().split() if text else []


def id_remainder(key: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: splits rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first ``keys`` integer columns, as tables of whole runs of equal keys.

    Each table comes with the bounds of its runs.
    """
    kept: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        new = run_starts(rows, keys)
        if len(new):
            yield rows.slice(0, new[-1]).combine_chunks(), np.r_[0, new]
            rows = rows.slice(new[-1])
        kept = rows
    if kept is not None and len(kept):
        yield kept.combine_chunks(), np.array([0, len(kept)])


def run_starts(rows: pa.Table, keys: int) -> np.ndarray:
    """Where the key differs from that of the row before."""
    changed = np.zeros(max(0, len(rows) - 1), bool)
    for i in range(keys):
        key = rows.column(i).to_numpy()
        changed |= key[1:] != key[:-1]
    return np.flatnonzero(changed) + 1
