"""K-means clustering of pages by performance profile."""

import itertools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, try_divide, when

from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import with_thresholds
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

GOOD_SHARE_COLUMNS = {
    metric: f"{metric.lower()}_good" for metric in ("LCP", "CLS", "INP", "TTFB")
}
MIN_TASKS, POINTS_PER_TASK = 4, 500_000
# Convergence tolerance. Once centroids move less than this, no page is noticeably closer to another centroid.
TOLERANCE = 1e-6
MAX_ITERATIONS = 10_000


def build_page_profiles(
    measurements: DataFrame, thresholds: DataFrame, min_measurements: int = 5
) -> DataFrame:
    """Compute the share of good measurements per metric, for pages with enough measurements of all four metrics."""

    def good_share(metric: str) -> Column:
        is_metric = col("metric_name") == metric
        good_count = count_if(is_metric & (col("metric_value") <= col("good_max")))
        return when(
            count_if(is_metric) >= min_measurements,
            try_divide(good_count, count_if(is_metric)),
        )

    by_page = with_thresholds(
        filter_not_null(measurements, "page_path"), thresholds
    ).groupBy("page_path")
    return filter_not_null(
        by_page.agg(
            *(
                good_share(metric).alias(name)
                for metric, name in GOOD_SHARE_COLUMNS.items()
            )
        ),
        *GOOD_SHARE_COLUMNS.values(),
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each page a k-means `cluster`. No cluster is empty given at least `num_clusters` distinct profiles."""
    profiles = materialize(profiles)
    feature_cols = list(GOOD_SHARE_COLUMNS.values())
    features = array_to_vector(array(*feature_cols))
    points = profiles.groupBy(*feature_cols).count()
    num_points = points.count()
    if num_points < 2:
        return profiles.withColumn("cluster", lit(0))
    # Initial centroids are sampled per partition, so reproducibility requires deterministic partitioning and order.
    points = points.repartition(
        MIN_TASKS + num_points // POINTS_PER_TASK, *feature_cols
    ).sortWithinPartitions(*feature_cols)
    model = _fit_without_empty_clusters(
        points.withColumn("features", features), min(num_clusters, num_points)
    )
    return model.transform(profiles.withColumn("features", features)).drop("features")


def _fit_without_empty_clusters(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in itertools.count())
    return next(
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
    )


def page_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages into four clusters by performance profile, since similar pages tend to need the same fix."""
    site = SiteData(spark, data_dir)
    return cluster_profiles(build_page_profiles(site.measurements(), site.thresholds()))
