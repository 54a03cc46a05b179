"""Embedding columns as rows of packed doubles, and back to matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str = "embedding") -> Column:
    """True for vectors without null, NaN or infinite components that are not null themselves."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(embedding).isNotNull() & fine, F.lit(False))


def matrix(rows: Iterable[bytes], width: int = 0) -> np.ndarray:
    """Packed vectors as a matrix of at least ``width`` columns; shorter vectors end in zeros."""
    rows = list(rows)
    width = max([width, *(len(r) // 8 for r in rows)])
    if all(len(r) == 8 * width for r in rows):
        return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), width)
    return np.frombuffer(b"".join(r.ljust(8 * width, b"\0") for r in rows), np.float64).reshape(len(rows), width)
