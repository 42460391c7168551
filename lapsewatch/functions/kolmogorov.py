"""P-values for the two-sample Kolmogorov-Smirnov (KS) test."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, sequence, sqrt, try_divide, when

from lapsewatch.functions.numeric import zero_if_negligible

# Below this threshold the Kolmogorov series converges slowly and equals 1 to twelve digits.
_SERIES_START = 0.2
_SERIES_TERMS = 100


def asymptotic_p_value(ks_statistic: Column, n: Column, m: Column) -> Column:
    """Compute the p-value for sample sizes ``n`` and ``m`` using the Kolmogorov series."""
    z = ks_statistic * sqrt(try_divide(n.cast("double") * m, n + m))
    series = aggregate(
        sequence(lit(1), lit(_SERIES_TERMS)),
        lit(0.0),
        lambda acc, k: acc + 2 * F.pow(-1.0, k - 1) * exp(-2 * k * k * z * z),
        zero_if_negligible,
    )
    return when(z < _SERIES_START, 1.0).otherwise(series)
