"""Exact quantiles without buffering a group, or a common value, in one task.

Spark's exact `percentile` keeps every value of a group in one aggregation
buffer, which a group holding a large share of a cohort cannot afford. Here
equal values are first reduced to a count, which combines before the shuffle;
the running count of each group's distinct values comes from the
range-partitioned `ordering.running_totals`. The ranks a quantile needs (two
per probability, for linear interpolation at position p(n-1)) form a small
table, and each is found at the value whose run of ranks covers it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake import session
from ecglake.operators.ordering import running_totals


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """(groups..., p, quantile) over the non-null values of each group, linearly interpolated.

    Groups without values have no rows.
    """
    g = list(groups)
    values = df.where(F.col(value).isNotNull()).groupBy(*g, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_ties"))
    runs = running_totals(values, g, ["_v"], ["_ties"])
    p = F.explode(F.array(*[F.lit(float(x)) for x in probs])).alias("p")
    position = F.col("p") * (F.col("_n") - 1)
    wanted = runs.groupBy(*g).agg(F.sum("_ties").alias("_n")).select(*g, "_n", p).select(
        *g, "p", F.floor(position).alias("_lo"), F.ceil(position).alias("_hi"), (position - F.floor(position)).alias("_frac"))
    # A run of equal values covers the ranks from its first up to, but not including, its running count.
    first, after = F.col("cum__ties") - F.col("_ties"), F.col("cum__ties")
    covers = lambda rank: (F.col(rank) >= first) & (F.col(rank) < after)
    at = lambda rank: F.max(F.when(covers(rank), F.col("_v")))
    found = runs.join(session.broadcast_if_small(wanted), g).where(covers("_lo") | covers("_hi")).groupBy(*g, "p").agg(
        F.first("_frac").alias("_frac"), at("_lo").alias("_vlo"), at("_hi").alias("_vhi"))
    return found.select(*g, "p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null values (mean of the middle two for even counts)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("r")).select("r.feature", "r.value")
    rows = exact_quantiles(long, ["feature"], "value", [0.5]).collect()
    found = {r["feature"]: r["quantile"] for r in rows}
    return {c: found.get(c) for c in columns}
