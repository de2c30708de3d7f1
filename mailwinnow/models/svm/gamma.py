"""Compute numeric values for the kernel's `scale` and `auto` gamma settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAMMAS = ("scale", "auto")


def gamma_values(entries: DataFrame, n_rows: int, n_terms: int) -> DataFrame:
    """Return one row with a sparse matrix's summary statistics, `gamma_auto` and `gamma_scale`.

    `entries` holds the `weight` of each stored entry and its number of `copies`. The variance is
    computed over all entries, including zeros.
    """
    weight = F.col("weight")
    copies = F.col("copies")
    size = F.lit(float(n_rows * n_terms))
    mean = F.try_divide(F.sum(copies * weight), size)
    mean_square = F.try_divide(F.sum(copies * weight * weight), size)
    variance = mean_square - mean * mean
    return entries.agg(
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(n_terms).cast("long").alias("n_terms"),
        F.zeroifnull(F.sum(copies)).alias("n_nonzero"),
        # If all entries are equal, the variance is only floating-point noise, so treat it as zero.
        F.when(variance > 1e-12 * mean_square, variance)
        .otherwise(0.0)
        .alias("entry_variance"),
    ).withColumns(
        {
            "gamma_auto": F.try_divide(F.lit(1.0), "n_terms"),
            "gamma_scale": F.coalesce(
                F.try_divide(F.lit(1.0), F.col("n_terms") * F.col("entry_variance")),
                F.lit(1.0),
            ),
        }
    )
