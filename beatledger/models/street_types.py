"""Cluster streets by crime category distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import record
from beatledger.models.fitting import require_convergence, vocabulary
from beatledger.operators.counting import count_by
from beatledger.session import map_concurrently
from beatledger.silver.cleaning import filter_named_streets
from beatledger.sources.scratch import cached, materialise

RESTARTS = 4
MAX_ITERATIONS = 1_000


def cluster_streets(
    crimes: DataFrame,
    num_clusters: int = 4,
    min_crimes: int = 20,
    num_partitions: int = 16,
) -> DataFrame:
    """Assign a 1-based ``cluster`` to each named street with enough crimes, using k-means on category shares.

    Spark seeds k-means per partition, so ``num_partitions`` is effectively part of the seed and is not derived
    from the data volume or Spark cluster size. One partition per few million streets is enough.
    """
    profiles = materialise(build_street_profiles(crimes, min_crimes))
    street_count = profiles.count()
    if street_count == 0:
        return profiles.select("street_name", "crimes", F.lit(1).alias("cluster"))
    partitioned = profiles.repartition(
        num_partitions, "street_name"
    ).sortWithinPartitions("street_name")
    with cached(partitioned.select("features")) as training:

        def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
            # The default solver fails if there are fewer distinct profiles than clusters.
            kmeans = KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=num_clusters,
                maxIter=MAX_ITERATIONS,
                tol=1e-5,
                solver="row",
            )
            model = kmeans.fit(training)
            require_convergence(model.summary.numIter, MAX_ITERATIONS)
            non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
            return (
                -non_empty_count,
                round(model.summary.trainingCost / street_count, 12),
            ), model

        _, best_model = min(
            map_concurrently(crimes.sparkSession, fit, range(RESTARTS)),
            key=lambda result: result[0],
        )
    return best_model.transform(profiles).select(
        "street_name", "crimes", (F.col("prediction") + 1).alias("cluster")
    )


def build_street_profiles(crimes: DataFrame, min_crimes: int) -> DataFrame:
    """Return each street's crime count (``crimes``) and a sparse vector of its category shares (``features``)."""
    counts = materialise(
        count_by(filter_named_streets(crimes), ["street_name", "category"], "crimes")
    )
    indexer = StringIndexerModel.from_labels(
        vocabulary(counts, "category"), inputCol="category", outputCol="axis"
    )
    category_counts = F.sort_array(
        F.collect_list(F.struct(F.col("axis").cast("int").alias("axis"), "crimes"))
    )
    streets = (
        indexer.transform(counts)
        .groupBy("street_name")
        .agg(F.sum("crimes").alias("crimes"), category_counts.alias("mix"))
    )
    shares = F.transform("mix.crimes", lambda count: count / F.col("crimes"))
    return streets.filter(F.col("crimes") >= min_crimes).select(
        "street_name",
        "crimes",
        _sparse_vector(len(indexer.labels), F.col("mix.axis"), shares).alias(
            "features"
        ),
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, but a JSON round trip stays in the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()])
    return F.from_json(
        F.to_json(F.struct(vector.alias("vector"))), record(vector=VectorUDT())
    )["vector"]
