"""Arrow batches of texts in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text that a worker handles at a time, unless one text is longer.
TOGETHER = 1 << 21


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 texts of a binary column; null counts as empty."""
    return [t or b"" for t in column.to_pylist()]


def by_size(batches: Iterator[pa.RecordBatch], column: int, size: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in the text column ``column``."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def quoted(name: str) -> str:
    """A column's name as Spark reads it, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def numbered(docs: DataFrame) -> DataFrame:
    """The same columns named c0, c1 and so on, so that no name clashes with an added one or holds a dot."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))


def typed(docs: DataFrame) -> list[str]:
    """Name and type of each column, quoted for a schema."""
    return [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in docs.schema]
