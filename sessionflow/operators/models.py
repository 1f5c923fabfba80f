"""Predictive models trained with Spark ML on session and user features.

Features are built with DataFrame aggregates; training and scoring run in
Spark ML (distributed logistic regression), so nothing is collected to the
driver but model coefficients.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.config import work_root
from sessionflow.operators.util import bucketed_running_sums


def session_prefix_features(sessionized: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session, features from its first event and from the same user's
    earlier sessions.

    How many events precede the first purchase would tell the label, so no
    feature depends on it.  A session that starts with a purchase has NULL
    for all features of its first event."""
    entry = F.min_by(F.struct("event_type", "page_url"), F.struct("event_ts", "event_id"))
    first = sessionized.groupBy("derived_session_key").agg(entry.alias("e")).select("derived_session_key", "e.*")
    feats = first.where("event_type != 'purchase'").select(
        "derived_session_key",
        (F.col("event_type") == "add_to_cart").cast("double").alias("first_cart"),
        F.coalesce(F.col("page_url").contains("utm_source="), F.lit(False)).cast("double").alias("entry_campaign"),
    )
    hist = bucketed_running_sums(
        sessions.withColumn("_day", F.to_date("session_start")),
        "user_id",
        "_day",
        ["session_start", "derived_session_key"],
        {"prior_sessions": F.lit(1), "prior_conversions": F.col("converted")},
    ).select(
        "derived_session_key",
        "dt",
        "converted",
        F.hour("session_start").alias("start_hour"),
        F.weekday("session_start").alias("start_weekday"),
        "prior_sessions",
        "prior_conversions",
    )
    out = hist.join(feats, "derived_session_key", "left")
    return out.withColumns(
        {
            "log_prior_sessions": F.log1p("prior_sessions"),
            "prior_rate": F.col("prior_conversions") / F.greatest(F.col("prior_sessions"), F.lit(1)),
            # Conversion rate of earlier sessions shrunk towards a typical
            # rate, so users with little history are not extreme.
            "prior_rate_smoothed": (F.col("prior_conversions") + F.lit(1.0)) / (F.col("prior_sessions") + F.lit(5.0)),
            "has_history": (F.col("prior_sessions") > 0).cast("int"),
        }
    )


ENTRY_FEATURES = ["first_cart", "entry_campaign"]
SESSION_FEATURES = [
    *ENTRY_FEATURES,
    "prior_rate",
    "prior_rate_smoothed",
    "has_history",
    "log_prior_sessions",
    "prior_sessions",
    "prior_conversions",
    "start_hour",
    "start_weekday",
]


def _logistic(features: list[str], label: str, weight: str | None = None) -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    if weight:
        lr = lr.setWeightCol(weight)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            lr,
        ]
    )



def probability(model, features: list[str]) -> F.Column:
    """The fitted pipeline's purchase probability as a SQL expression.

    Scoring with the coefficients keeps the work in generated JVM code and
    ships no model object to the tasks."""
    scaler, lr = model.stages[1], model.stages[2]
    z = F.lit(float(lr.intercept))
    for name, std, w in zip(features, scaler.std.toArray(), lr.coefficients.toArray()):
        if std > 0 and w != 0:
            z = z + F.col(name).cast("double") * F.lit(float(w / std))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def session_conversion_model(
    sessionized: DataFrame, sessions: DataFrame, first_scored_day: str = "2025-03-24"
) -> DataFrame:
    """Train on sessions starting before ``first_scored_day``; score the rest.
    Returns derived_session_key and p_convert."""
    work_root(sessions.sparkSession)
    data = session_prefix_features(sessionized, sessions).withColumn("label", F.col("converted").cast("double"))
    # Training passes over the features many times: materialize them once
    # in the shared checkpoint folder, which also cuts their long lineage.
    data = data.checkpoint(eager=True)
    day = F.to_date(F.lit(first_scored_day))
    # Unknown first events count as the average one of the training sessions.
    means = data.where(F.col("dt") < day).agg(*(F.mean(c).alias(c) for c in ENTRY_FEATURES)).first().asDict()
    data = data.fillna({c: means[c] or 0.0 for c in ENTRY_FEATURES})
    model = _logistic(SESSION_FEATURES, "label").fit(data.where(F.col("dt") < day))
    scored = data.where(F.col("dt") >= day)
    return scored.select("derived_session_key", probability(model, SESSION_FEATURES).alias("p_convert"))


USER_FEATURES = [
    "events",
    "sessions",
    "active_days",
    "purchases",
    "carts",
    "days_since_last",
    "events_last_7d",
    "purchases_last_7d",
]


def user_features(clean: DataFrame, cutoff: F.Column) -> DataFrame:
    """Per user active up to ``cutoff`` (a date), features from events on or
    before it."""
    ev = clean.where(F.col("dt") <= cutoff)
    recent = F.col("dt") > F.date_sub(cutoff, 7)
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("dt").alias("active_days"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
        F.datediff(cutoff, F.max("dt")).alias("days_since_last"),
        F.count_if(recent).alias("events_last_7d"),
        F.count_if(recent & (F.col("event_type") == "purchase")).alias("purchases_last_7d"),
        F.count_distinct(F.date_trunc("hour", "event_ts")).alias("sessions"),
    )


def purchased_within(clean: DataFrame, cutoff: F.Column, days: int = 7) -> DataFrame:
    """Users with a purchase in the ``days`` after ``cutoff``."""
    return (
        clean.where(
            (F.col("event_type") == "purchase") & (F.col("dt") > cutoff) & (F.col("dt") <= F.date_add(cutoff, days))
        )
        .select("user_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def user_purchase_propensity(clean: DataFrame, cutoff: str | _dt.date | None = None, horizon: int = 7) -> DataFrame:
    """Probability that each user active up to ``cutoff`` purchases in the
    next ``horizon`` days.  Trained on the same features one horizon
    earlier, labelled by what happened in the following horizon.  The
    default cutoff is ``horizon`` days before the last event date, so its
    outcome is observable."""
    work_root(clean.sparkSession)
    cut = (
        F.to_date(F.lit(str(cutoff)))
        if cutoff is not None
        else F.date_sub(clean.select(F.max("dt")).scalar(), horizon)
    )
    train_cut = F.date_sub(cut, horizon)
    train = user_features(clean, train_cut).join(purchased_within(clean, train_cut, horizon), "user_id", "left")
    train = train.fillna({"label": 0.0}).checkpoint(eager=True)
    model = _logistic(USER_FEATURES, "label").fit(train)
    scored = user_features(clean, cut)
    return scored.select(
        "user_id",
        cut.alias("cutoff_date"),
        probability(model, USER_FEATURES).alias("p_purchase_7d"),
    )
