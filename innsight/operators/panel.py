"""Least squares on monthly values of many hotels, apart from each hotel's and each month's level.

Every hotel's values are taken as differences from its own means, which removes
its level. What is left is a regression on the month and the given columns, a few
dozen in all, so its normal equations are sums over hotels of small matrices.
Tasks add these up; only the sums reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a column's variation that has to be its own for an estimate.
OWN_SHARE = 1e-10

# Ship this package's code with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules["innsight"])


def _centred(row, months: int) -> np.ndarray:
    """A hotel's month indicators, columns and values, less their means."""
    at = np.asarray(row.months)
    table = np.hstack([np.eye(months)[at], np.vstack(row.xs), np.asarray(row.ys, dtype=float)[:, None]])
    centred = table - table.mean(axis=0)
    # What rounding leaves of a column that is constant within the hotel.
    centred[:, np.abs(centred).max(axis=0) <= 1e-13 * np.abs(table).max(axis=0)] = 0
    return centred


def _summed(panel: DataFrame, size: int, term: Callable[[object], np.ndarray]) -> np.ndarray:
    """Sum over hotels of a ``size`` x ``size`` matrix."""
    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for row in batch.itertuples():
                total += term(row)
        yield pd.DataFrame({"cells": [total.ravel()]})

    cells = panel.mapInPandas(added, "cells array<double>").select(F.posexplode("cells").alias("at", "v"))
    total = np.zeros(size * size)
    for r in cells.groupBy("at").agg(F.sum("v").alias("v")).collect():
        total[r["at"]] = r.v
    return total.reshape(size, size)


def effects(panel: DataFrame, months: int, columns: int) -> list[tuple[float | None, float | None]]:
    """Estimate and standard error of each column; None where the data leave it undetermined.

    ``panel`` has a row per hotel: ``months: array<int>`` from 0, ``xs:
    array<array<double>>`` and ``ys: array<double>``, in the same order. Errors
    may depend on each other within a hotel. Without rows nothing is determined.
    """
    size = months + columns
    gram = _summed(panel, size + 1, lambda row: (lambda t: t.T @ t)(_centred(row, months)))
    scale = np.sqrt(np.diag(gram)[:size])
    scale = np.divide(1, scale, out=np.zeros(size), where=scale > 0)
    values, vectors = np.linalg.eigh(gram[:size, :size] * np.outer(scale, scale))
    kept = values > OWN_SHARE * max(values.max(), 1)
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T * np.outer(scale, scale)
    slopes = inverse @ gram[:size, size]

    def score(row) -> np.ndarray:
        table = _centred(row, months)
        s = table[:, :size].T @ (table[:, size] - table[:, :size] @ slopes)
        return np.outer(s, s)

    variance = np.diag(inverse @ _summed(panel, size, score) @ inverse)
    # A determined column has no part in the directions that were left out.
    free = np.sqrt((vectors[:, ~kept] ** 2).sum(axis=1))
    return [(float(slopes[i]), float(np.sqrt(max(variance[i], 0)))) if scale[i] > 0 and free[i] < 1e-5 else (None, None)
            for i in range(months, size)]
