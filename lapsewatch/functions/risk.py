"""Bucket churn probabilities into risk levels."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from lapsewatch.functions.numeric import is_finite

# Inclusive lower bounds of the medium and high risk levels.
MEDIUM_RISK = 0.3
HIGH_RISK = 0.7


def risk_level(probability: Column) -> Column:
    """Map a probability to 'Low', 'Medium' or 'High', or to null if it is not a finite number."""
    level = (
        when(probability < MEDIUM_RISK, "Low")
        .when(probability < HIGH_RISK, "Medium")
        .otherwise("High")
    )
    return when(is_finite(probability), level)
