"""Session purchase propensity: logistic regression on device, traffic and browsing features."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nightmart.functions.dates import make_utc_timestamp
from nightmart.operators.combine import stack
from nightmart.operators.ordering import running_sum, scan
from nightmart.web.events import HAS_SESSION_KEYS, SESSION_KEYS

# Features use only these events, because cart and checkout events would leak the label.
BROWSING_EVENTS = (
    "first_visit",
    "session_start",
    "page_view",
    "user_engagement",
    "view_item",
)
# Feature hashing keeps the model size fixed regardless of categorical cardinality.
NUM_HASHED_FEATURES = 1024

_BROWSING_FILTER = f"FILTER (WHERE event_name IN {BROWSING_EVENTS})"
_FEATURE_EXPRS = {
    "device": f"min(device_category) {_BROWSING_FILTER}",
    "medium": f"min(medium) {_BROWSING_FILTER}",
    "channel": "min(channel) FILTER (WHERE event_name = 'session_start')",
    "depth": "ln(1 + count_if(event_name = 'page_view'))",
    "engagement": "ln(1 + count_if(event_name = 'user_engagement'))",
    "saw_item": "sign(count_if(event_name = 'view_item'))",
    "is_new": "sign(count_if(event_name = 'first_visit'))",
}


def build_session_features(
    flat_events: DataFrame, scoring_start_date: date
) -> DataFrame:
    """Build the features and label for each session.

    Sessions that started before `scoring_start_date` (UTC) are flagged `is_training`.
    """
    cutoff = make_utc_timestamp(lit(scoring_start_date), 0)
    return (
        flat_events.filter(f"{HAS_SESSION_KEYS} AND event_timestamp IS NOT NULL")
        .groupBy(*SESSION_KEYS)
        .agg(
            F.expr("count_if(event_name = 'page_view') AS page_views"),
            F.expr("bool_or(event_name <=> 'purchase') AS purchased"),
            (F.min("event_timestamp") < cutoff).alias("is_training"),
            *(F.expr(expr).alias(name) for name, expr in _FEATURE_EXPRS.items()),
        )
    )


def fit(sessions: DataFrame) -> PipelineModel:
    """Fit the pipeline on distinct feature rows, weighted by session count.

    Weighting gives the same fit from far fewer rows. One featureless session per class is added
    as a prior, so the fit is defined even before the first purchase.
    """
    weighted_features = sessions.groupBy(*_FEATURE_EXPRS, "purchased").agg(
        count("*").alias("weight")
    )
    prior = sessions.sparkSession.sql(
        "VALUES (false, 1), (true, 1) AS prior(purchased, weight)"
    )
    training_df = (
        stack([weighted_features, prior])
        .fillna(0.0)
        .withColumn("label", col("purchased").cast("double"))
    )
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURE_EXPRS),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Return each session's predicted purchase probability, page views and label."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(sessions).select(
        *SESSION_KEYS, "page_views", "purchased", probability.alias("score")
    )


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of `score` and of `page_views`, counting ties as 0.5."""
    class_counts = (
        scored_df.unpivot("purchased", ["score", "page_views"], "predictor", "level")
        .groupBy("predictor", "level")
        .agg(
            F.expr("count_if(purchased) AS buying"),
            F.expr("count_if(NOT purchased) AS leaving"),
        )
    )
    cumulative_counts = scan(
        class_counts,
        ["predictor"],
        ["level"],
        leaving_so_far=running_sum(col("leaving")),
    )
    return cumulative_counts.groupBy("predictor").agg(
        F.expr("""try_divide(sum(buying * (leaving_so_far - leaving / 2)),
                          double(sum(buying)) * sum(leaving)) AS area_under_curve""")
    )
