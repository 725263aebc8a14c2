"""Cluster projects by emissions mix so that recommendations can be tailored to each cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit

from carbontally.functions.text import to_column_label
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.settings import USAGE_CATEGORIES

SHARE_COLUMNS = {
    f"{to_column_label(category)}_share": category for category in USAGE_CATEGORIES
}

_KMEANS_SEEDS = (1, 2, 3)
# Convergence threshold for centroid movement, relative to the shares' overall standard deviation.
_KMEANS_TOLERANCE = 0.003


def compute_category_shares(emissions: DataFrame) -> DataFrame:
    """Compute each project's share of positive emissions in each of the four usage categories."""
    share_exprs = [
        expr(
            f"sum(IF(usage_category = '{category}', co2_mg, 0)) / sum(co2_mg) AS {name}"
        )
        for name, category in SHARE_COLUMNS.items()
    ]
    eligible = emissions.filter(f"co2_mg > 0 AND usage_category IN {USAGE_CATEGORIES}")
    return eligible.groupBy("project_id").agg(*share_exprs)


def cluster_projects(emissions: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each project's shares and ``cluster_id`` from the best of several k-means fits."""
    shares = checkpoint(compute_category_shares(emissions))
    stddev = shares.selectExpr(
        f"sqrt({' + '.join(f'var_pop({n})' for n in SHARE_COLUMNS)})"
    ).first()[0]
    if not stddev:
        # The input is empty or all projects have identical shares.
        return shares.withColumn("cluster_id", lit(0))
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    vectors = assembler.transform(shares)
    kmeans = partial(
        KMeans,
        k=num_clusters,
        predictionCol="cluster_id",
        tol=_KMEANS_TOLERANCE * stddev,
    )
    fit_tasks = [partial(kmeans(seed=seed).fit, vectors) for seed in _KMEANS_SEEDS]
    best_model = min(
        run_concurrently(shares.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(vectors).drop("features")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid."""
    centroid_exprs = [avg(name).alias(name) for name in SHARE_COLUMNS]
    return clustered.groupBy("cluster_id").agg(
        expr("count(*) AS projects"), *centroid_exprs
    )
