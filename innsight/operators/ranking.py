"""Exact ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps of values per doubling.
STEPS = 16


def with_rank(rows: DataFrame, group: Sequence[str], value: str, to: str = "rank") -> DataFrame:
    """``rows`` with their rank by descending ``value``, which is above 0; ties share a rank.

    Values are cut into steps on a logarithmic scale. How many rows of a group
    lie in higher steps comes from counts, so only a step is ever sorted, not a
    whole group.
    """
    stepped = rows.withColumn("_step", F.floor(F.log2(F.col(value).cast("double")) * STEPS))
    higher = Window.partitionBy(*group).orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    above = stepped.groupBy(*group, "_step").count().withColumn("_above", F.coalesce(F.sum("count").over(higher), F.lit(0)))
    within = F.rank().over(Window.partitionBy(*group, "_step").orderBy(F.desc(value)))
    return (stepped.join(above.drop("count"), [*group, "_step"]).withColumn(to, (F.col("_above") + within).cast("bigint"))
            .drop("_step", "_above"))
