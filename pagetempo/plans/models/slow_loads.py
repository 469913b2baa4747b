"""Classifier that predicts slow page loads from request-time features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, concat, date_sub, lit, pmod

from pagetempo.functions.times import HOUR, date_at_offset, time_slot
from pagetempo.functions.urls import extract_host, path_segments
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import global_aggregate
from pagetempo.operators.page_loads import PAGE_LOAD_KEY, page_loads
from pagetempo.operators.sessions import with_lcp_rating
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize, new_scratch_path

# Attributes available to the server at request time, in addition to the page and timestamp.
REQUEST_ATTRIBUTES = (
    "device_category",
    "device_os",
    "browser",
    "country",
    "traffic_medium",
    "connection_type",
    "navigation_type",
    "experiment_variant",
)
SECTION_COLUMNS = ("host", "section", "subsection")
FEATURES = [*REQUEST_ATTRIBUTES, *SECTION_COLUMNS, "part_of_day"]
# Feature hashing keeps the model size fixed and handles categories not seen in training.
NUM_HASH_FEATURES = 2**14
# L2 regularization strength relative to the summed loss. It only matters for rare categories.
L2_PENALTY = 3.0
LOSS_TOLERANCE = 1e-4
# Distributed floating-point sums vary slightly between runs, so probabilities are rounded for reproducibility.
ROUNDING_DIGITS = 4


def label_slow_loads(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return page loads with a start time and an LCP, flagged as `slow` if the LCP exceeds the good threshold."""
    loads = filter_not_null(
        page_loads(events, "page_path", *REQUEST_ATTRIBUTES), "started_at"
    )
    is_slow = (col("rating") != "good").alias("slow")
    return with_lcp_rating(loads, thresholds).select(
        *PAGE_LOAD_KEY, "started_at", "page_path", *REQUEST_ATTRIBUTES, is_slow
    )


def _with_features(requests: DataFrame) -> DataFrame:
    page_path = col("page_path")
    segments = concat(array(extract_host(page_path)), path_segments(page_path))
    sections = {
        name: array_join(F.slice(segments, 1, depth), "/")
        for depth, name in enumerate(SECTION_COLUMNS, start=1)
    }
    part_of_day = pmod(time_slot("started_at", 4 * HOUR), lit(6)).cast("string")
    return requests.withColumns({**sections, "part_of_day": part_of_day})


def train_model(loads: DataFrame, model_path: str) -> bool:
    """Fit a logistic regression and save it to a new path. Return False if there is no training data."""
    label = col("slow").cast("double").alias("label")
    examples = materialize(_with_features(loads).groupBy(*FEATURES, label).count())
    (num_loads,) = examples.agg(F.sum("count")).first()
    if not num_loads:
        return False
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=L2_PENALTY / num_loads,
        standardization=False,
        tol=LOSS_TOLERANCE,
    )
    PipelineModel([hasher, estimator.fit(hasher.transform(examples))]).save(model_path)
    return True


def score_requests(requests: DataFrame, model_path: str) -> DataFrame:
    """Add `slow_probability` using the saved model. Requires `page_path`, `started_at` and the request attributes."""
    scored = PipelineModel.load(model_path).transform(_with_features(requests))
    probability = F.round(vector_to_array(col("probability"))[1], ROUNDING_DIGITS)
    return scored.select(*requests.columns, probability.alias("slow_probability"))


def score_latest_days(
    loads: DataFrame, model_path: str, holdout_days: int = 14
) -> DataFrame:
    """Score the last `holdout_days` UTC days with a model trained on earlier loads, or as 0.5 if there are none."""
    loads = materialize(loads.withColumn("day", date_at_offset("started_at")))
    is_holdout = col("day") > global_aggregate(
        loads, date_sub(F.max("day"), holdout_days)
    )
    if train_model(loads.filter(~is_holdout), model_path):
        scored = score_requests(loads.filter(is_holdout), model_path)
    else:
        scored = loads.filter(is_holdout).withColumn("slow_probability", lit(0.5))
    return scored.select(*PAGE_LOAD_KEY, "slow", "slow_probability")


def slow_load_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted slow-load probability and the actual label for each page load in the last two weeks."""
    site = SiteData(spark, data_dir)
    return score_latest_days(
        label_slow_loads(site.daily_events(), site.thresholds()),
        new_scratch_path(spark, "model"),
    )
