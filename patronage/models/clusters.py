"""K-means clustering of customers on recency, frequency and monetary value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.history import log_scale
from patronage.models.stored import StoredModel

# Maps each standardised clustering feature to its source metric.
FEATURE_TO_METRIC = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary",
}


@dataclass(frozen=True)
class ClusterModel(StoredModel):
    """The mean and standard deviation of each log-scaled metric, and the cluster centres as z-scores."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(cls, buyers: DataFrame, num_clusters: int, seed: int = 1) -> ClusterModel:
        """Fit k-means on scored buyers. Clusters are numbered in descending order of monetary value."""
        log_metrics = [log_scale(metric) for metric in FEATURE_TO_METRIC.values()]
        means, stddevs = buyers.agg(
            F.array(*map(F.avg, log_metrics)), F.array(*map(F.stddev_pop, log_metrics))
        ).first()
        if not any(stddevs):
            zeros = [0.0] * len(FEATURE_TO_METRIC)
            return cls([mean or 0.0 for mean in means], zeros, [zeros])
        vectors = (
            cls(means, stddevs)
            .standardize(buyers)
            .select(array_to_vector(F.array(*FEATURE_TO_METRIC)).alias("features"))
        )
        centres = (
            KMeans(k=num_clusters, seed=seed, tol=0.02).fit(vectors).clusterCenters()
        )
        return cls(
            means,
            stddevs,
            sorted(
                (centre.tolist() for centre in centres), key=lambda centre: -centre[-1]
            ),
        )

    def standardize(self, buyers: DataFrame) -> DataFrame:
        """Add a z-score column for each log-scaled metric."""
        return buyers.withColumns(
            {
                feature: (log_scale(metric) - mean) / stddev if stddev else F.lit(0.0)
                for (feature, metric), mean, stddev in zip(
                    FEATURE_TO_METRIC.items(), self.means, self.deviations
                )
            }
        )

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add the z-scores and the ``cluster_no`` of the nearest centre. Also works for buyers unseen in training."""
        distances = F.array(
            *(
                sum(
                    (F.col(feature) - coord) ** 2
                    for feature, coord in zip(FEATURE_TO_METRIC, centre)
                )
                for centre in self.centres
            )
        )
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        return self.standardize(buyers).withColumn("cluster_no", nearest.cast("int"))
