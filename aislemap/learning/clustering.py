"""Cluster queries by their click distribution over second-level categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from aislemap.sources.scratch import materialize


def cluster_query_intents(
    level_scores: DataFrame, k: int = 20, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on each query's normalised second-level category scores.

    Returns assignments as ``term_query, n_categories, cluster, distance`` (squared distance) and
    centroids as ``cluster, cate_id, share``. A centroid is the unweighted mean of its final
    members. Vectors and centroids have one dimension per second-level category.
    """
    queries = materialize(
        level_scores.filter("level = 'cate2' AND click_score IS NOT NULL")
        .repartition("term_query")
        .groupBy("term_query", "cate_id")
        .agg(F.sum("click_score").alias("score"))
        .withColumn("share", expr("score / sum(score) OVER (PARTITION BY term_query)"))
        .groupBy("term_query")
        .agg(expr("map_from_entries(collect_list(struct(cate_id, share))) AS shares"))
    )
    members = _assign_clusters(queries, k, seed)
    centroids = materialize(
        members.selectExpr("cluster", "explode(shares) AS (cate_id, share)")
        .groupBy("cluster", "cate_id")
        .agg(F.sum("share").alias("mass"))
        # Every member's shares sum to 1, so a cluster's total mass equals its size.
        .selectExpr(
            "cluster",
            "cate_id",
            "mass / sum(mass) OVER (PARTITION BY cluster) AS share",
        )
    )
    centroid_maps = centroids.groupBy("cluster").agg(
        expr("map_from_entries(collect_list(struct(cate_id, share))) AS centre"),
        expr("sum(share * share) AS centre_size"),
    )
    distance = """aggregate(map_entries(shares), centre_size,
                            (sum, e) -> sum + e.value * (e.value - 2 * centre[e.key]))"""
    assignments = members.join(centroid_maps, "cluster").selectExpr(
        "term_query",
        "bigint(size(shares)) AS n_categories",
        "cluster",
        f"greatest({distance}, 0D) AS distance",
    )
    return assignments, centroids


def _assign_clusters(queries: DataFrame, k: int, seed: int) -> DataFrame:
    categories = (
        queries.selectExpr("explode(map_keys(shares)) AS cate_id").distinct().collect()
    )
    if len(categories) < 2:
        return queries.withColumn("cluster", lit(0))
    category_ids = ", ".join(f"{cate_id}L" for (cate_id,) in sorted(categories))
    dense_shares = expr(
        f"transform(array({category_ids}), id -> coalesce(shares[id], 0D))"
    )
    vectors = queries.withColumn("features", array_to_vector(dense_shares))
    model = KMeans(k=k, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster").fit(
        vectors
    )
    return model.transform(vectors).drop("features")
