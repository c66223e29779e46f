"""Ordinal bins: equal-frequency (quantile) and equal-width (uniform).

Edges are fitted in one aggregate over the whole column, evaluated once as a scalar
subquery, so binning a row is a plain expression.  Quantile edges are the linearly
interpolated percentiles at ``k / n_bins``, rounded to 9 decimals so floating-point
noise cannot move a value that sits on an edge; an edge within 1e-8 of the edge
before it is dropped.  A value's bin is the number of inner edges at or below it:
a value on an edge goes up, and the maximum stays in the last bin.  A constant
column gives bin 0 everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE_DECIMALS = 9
EDGE_TOLERANCE = 1e-8


def _drop_close_edges(edges: Column) -> Column:
    return F.filter(
        edges,
        lambda e, i: (i == 0) | (e - F.element_at(edges, i) > F.lit(EDGE_TOLERANCE)),
    )


def quantile_edges(
    df: DataFrame, column: str, n_bins: int = 10, *, approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One row holding ``edges``: the kept bin edges of ``column``, ascending.

    The exact percentile keeps one counter per distinct value.  For counts that is
    small (distinct totals summing to N number at most about sqrt(2N)); use
    ``approximate`` for continuous columns or very many rows, which takes
    ``percentile_approx`` edges (each an actual value, rank error about 1/accuracy).
    """
    probs = F.array(*[F.lit(k / n_bins) for k in range(n_bins + 1)])
    value = F.col(column).cast("double")
    raw = F.percentile_approx(value, probs, accuracy) if approximate else F.percentile(value, probs)
    rounded = F.transform(raw, lambda e: F.round(e.cast("double"), EDGE_DECIMALS))
    return df.agg(rounded.alias("__edges")).select(_drop_close_edges(F.col("__edges")).alias("edges"))


def bin_by_edges(value: Column | str, edges: Column | str) -> Column:
    """Number of edges other than the first and last that are at or below ``value``."""
    value = F.col(value) if isinstance(value, str) else value
    edges = F.col(edges) if isinstance(edges, str) else edges
    inner = F.filter(edges, lambda e, i: (i > 0) & (i < F.size(edges) - 1) & (e <= value))
    return F.size(inner).cast("int")


def quantile_bins(
    df: DataFrame,
    column: str,
    output: str,
    n_bins: int = 10,
    *,
    approximate: bool = False,
    keep_edges: bool = False,
) -> DataFrame:
    """Add ``output``, the quantile bin of ``column``; edges fitted over ``df``."""
    edges = quantile_edges(df, column, n_bins, approximate=approximate).scalar()
    out = df.withColumn("edges", edges).withColumn(output, bin_by_edges(F.col(column), F.col("edges")))
    return out if keep_edges else out.drop("edges")


def uniform_edges(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Scalar subqueries for the minimum and maximum of ``column``."""
    value = F.col(column).cast("double")
    return df.agg(F.min(value)).scalar(), df.agg(F.max(value)).scalar()


def uniform_bin(value: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """Count of ``lo + k (hi - lo) / n_bins`` for k = 1 … n_bins-1 at or below ``value``."""
    steps = [F.when(lo + F.lit(k) * (hi - lo) / F.lit(n_bins) <= value, 1).otherwise(0) for k in range(1, n_bins)]
    total = steps[0]
    for s in steps[1:]:
        total = total + s
    return F.when(hi == lo, F.lit(0)).otherwise(total).cast("int")


def uniform_bins(df: DataFrame, columns: dict[str, str], n_bins: int = 3) -> DataFrame:
    """Add an equal-width bin per column; ``columns`` maps input column to output name."""
    out = df
    for c, name in columns.items():
        lo, hi = uniform_edges(df, c)
        out = out.withColumn(name, uniform_bin(F.col(c).cast("double"), lo, hi, n_bins))
    return out
