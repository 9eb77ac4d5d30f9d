"""Column expressions for measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a missing temperature or humidity in the hourly weather files.
MISSING_READING = -999.0


def null_if_missing(value: Column) -> Column:
    """Replace NaN and the missing-value sentinel in an hourly measurement with null."""
    return F.when((value != MISSING_READING) & ~F.isnan(value), value)


def safe_corr(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over rows where both values are non-null; return null if undefined.

    Spark's ``corr`` fails on a constant column in ANSI mode. Constant columns are detected by min and max, because
    merging partial variances can leave a small floating-point error instead of 0.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    )
