"""K-means buyer clustering, as an alternative to the rule-based RFM segments."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.fact import CUSTOMER_UNIQUE_ID
from marketmill.functions.regression import is_non_constant
from marketmill.operators.learning import assemble_features
from marketmill.operators.rfm import MEASURES, compute_rfm_measures

# Centroid shifts below this, in standard deviations, reassign well under 1% of buyers.
_CONVERGENCE_TOLERANCE = 5e-3
_MAX_ITERATIONS = 300
_MAX_INIT_ATTEMPTS = 5
_SINGLE_TASK_BUYERS = 2_000


def rfm_clusters(fact: DataFrame, clusters: int = 5, seed: int = 42) -> DataFrame:
    """Cluster all buyers with k-means on standardised recency, log frequency and log spend.

    `cluster_id` starts at 1 and is ordered by ascending mean recency. A fit that produces an
    empty cluster is retried with the next seed.
    """
    buyers, buyer_count = compute_rfm_measures(fact)
    spend = F.greatest("monetary", F.lit(0))
    scaled_features = _standardise_features(
        buyers, [F.col("recency"), F.log1p("frequency"), F.log1p(spend)]
    )
    if not scaled_features:
        return buyers.withColumn("cluster_id", F.lit(1).cast("bigint"))
    buyer_features = buyers.withColumn("features", assemble_features(scaled_features))
    training = _repartition_deterministically(buyer_features, buyer_count)

    for init_seed in range(seed, seed + _MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=clusters,
            seed=init_seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        )
        model = kmeans.fit(training)
        predictions = model.transform(buyer_features)
        mean_recency = dict(
            predictions.groupBy("prediction").agg(F.avg("recency")).collect()
        )
        if len(mean_recency) == len(model.clusterCenters()):
            break

    labels = sorted(mean_recency, key=lambda label: (mean_recency[label], label))
    cluster_id = F.array_position(F.lit(labels), F.col("prediction"))
    return predictions.select(
        CUSTOMER_UNIQUE_ID, *MEASURES, cluster_id.alias("cluster_id")
    )


def _repartition_deterministically(buyers: DataFrame, buyer_count: int) -> DataFrame:
    """Partition and sort by buyer ID so that seeded initialisation is reproducible.

    Training runs many short jobs, so partition count and partition size both scale with the
    square root of the buyer count.
    """
    num_partitions = math.ceil(math.sqrt(buyer_count / _SINGLE_TASK_BUYERS))
    return buyers.repartition(num_partitions, CUSTOMER_UNIQUE_ID).sortWithinPartitions(
        CUSTOMER_UNIQUE_ID
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance, dropping constant features."""
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.when(is_non_constant(col), F.stddev_pop(col)))
            for col in features
        )
    ).first()
    return [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
