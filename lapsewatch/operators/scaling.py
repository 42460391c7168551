"""Z-score standardization using statistics fitted on training rows and reused for scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop, when

from lapsewatch.functions.numeric import column
from lapsewatch.operators.reshape import unpivot_features_by_index, with_feature_names


@dataclass(frozen=True)
class ScalerStats:
    """The mean and population standard deviation of each feature."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Self:
        """Fit on finite features. A constant feature gets deviation 1, so that it scales to 0."""
        is_constant = F.min("value") == F.max("value")
        feature_stats = (
            unpivot_features_by_index(rows, features)
            .groupBy("feature")
            .agg(
                when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
                when(~is_constant, stddev_pop("value")).alias("deviation"),
            )
            .transform(with_feature_names, features)
            .collect()
        )
        return cls(
            means={row.feature: row.mean for row in feature_stats},
            deviations={row.feature: row.deviation or 1.0 for row in feature_stats},
        )

    def z_score(self, feature: str, value: Column) -> Column:
        """Standardize a value using the given feature's statistics."""
        return (value - self.means[feature]) / self.deviations[feature]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace every fitted feature with its z-score."""
        return rows.withColumns(
            {name: self.z_score(name, column(name)) for name in self.means}
        )
