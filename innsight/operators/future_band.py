"""The band of a future value: noise, and slope changes that have not happened yet.

From the last known month on, the slope changes at random moments, as often and by
as much as the fitted trend could: a Poisson number of changes, each of a Laplace
amount, which has acted on the value since its moment. One change thus adds
``c V L`` with ``V`` uniform on [0, 1], ``L`` of the standard Laplace distribution
and ``c`` the months ahead times the mean size of a change. Its characteristic
function is ``atan(c s) / (c s)``; that of all changes and the noise together is

    exp(-(noise s)^2 / 2 + changes (atan(c s) / (c s) - 1)).

The distribution is symmetric, so its 90% quantile is the half-width of the 80%
band. It is found by inverting this function numerically.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.operators.model import BAND_Z

#: Halvings of the interval that holds the quantile.
HALVINGS = 30


def half_width(noise: float, changes: float, size: float) -> float:
    """90% quantile of normal noise plus a Poisson number ``changes`` of ``size`` times uniform times Laplace.

    The noise has to be above 0 unless there is nothing else.
    """
    spread = np.sqrt(noise ** 2 + 2 * changes * size ** 2 / 3)
    if not changes * size > 0 or spread < noise * 1.0001:
        return BAND_Z * noise
    low, high = BAND_Z * noise, spread / np.sqrt(0.2)  # by Chebyshev's inequality
    step = np.pi / (4 * high)
    s = (np.arange(int(7 / noise / step) + 1) + 0.5) * step
    weight = np.exp(-(noise * s) ** 2 / 2 + changes * (np.arctan(size * s) / (size * s) - 1)) / s * step / np.pi
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        if (weight * np.sin(s * middle)).sum() < 0.4:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def future_half_width(noise_sd: Column, change_rate: Column, change_size: Column, months: Column) -> Column:
    """:func:`half_width` of a value ``months`` ahead; sizes are in y per month, the rate is per month."""
    @F.pandas_udf("double")
    def width(noise: pd.Series, changes: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([half_width(*row) for row in zip(noise, changes, size)], dtype=float)

    return width(noise_sd, change_rate * months, change_size * months)
