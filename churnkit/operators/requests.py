"""Scoring requests: first arrivals, validation, scoring and per-customer merges.

A request may arrive several times (retries with a later arrival time, or exact copies), always
with the same content. Each request is taken once, at its first arrival, through a grouped
``min_by`` whose map-side partial aggregation keeps even a heavily retried request cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.linear import LinearModel
from churnkit.operators.ordering import previous_rows

OK = "ok"


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: uid, sent_at, features, first_received, n_rows.

    Each field is its own ``min_by`` over the arrival time (every copy of a request carries the
    same content), so a job that needs only some fields lets Catalyst drop the others from the
    aggregation and from the scan.
    """
    received = F.col("received_at")
    return requests.groupBy("request_id").agg(
        F.min_by("uid", received).alias("uid"),
        F.min_by("sent_at", received).alias("sent_at"),
        F.min_by("features", received).alias("features"),
        F.min(received).alias("first_received"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def request_status(features: Column, width: int) -> Column:
    """'no_features', 'bad_width', 'missing_value' or 'ok'."""
    return (
        F.when(features.isNull(), F.lit("no_features"))
        .when(F.size(features) != width, F.lit("bad_width"))
        .when(F.exists(features, lambda v: v.isNull()), F.lit("missing_value"))
        .otherwise(F.lit(OK))
    )


def score_requests(arrivals: DataFrame, model: LinearModel, width: int = 12, *more) -> DataFrame:
    """request_id, uid, sent_at, status, probability, prediction, outcome ('churn'/'stay').

    ``more`` columns are kept as well, in front of the outcome.
    Probability and prediction are set only for well-formed requests. Fails when the model's
    width differs from the expected request width.
    """
    if model.width != width:
        raise ValueError(f"model has {model.width} weights but requests carry {width} values")
    f = F.col("features")
    status = request_status(f, width)
    ok = F.col("status") == OK
    return arrivals.withColumn("status", status).select(
        "request_id", "uid", "sent_at", "status",
        F.when(ok, model.score(f)).alias("probability"),
        F.when(ok, model.predict(f)).alias("prediction"), *more,
    ).withColumn(
        "outcome",
        F.when(F.col("prediction") == 1.0, F.lit("churn"))
        .when(F.col("prediction") == 0.0, F.lit("stay")),
    )


def score_first_arrivals(raw: DataFrame, model: LinearModel, width: int = 12) -> DataFrame:
    """``score_requests`` of every request's first arrival, with n_values, its number of features.

    Rows are scored where they are read and taken once afterwards, so that the features need not
    be moved. Every copy of a request scores the same.
    """
    rows = score_requests(raw, model, width, F.size("features").alias("n_values"), "received_at")
    fields = [c for c in rows.columns if c not in ("request_id", "received_at")]
    return rows.groupBy("request_id").agg(*[F.min_by(c, "received_at").alias(c) for c in fields])


def scorable(requests: DataFrame, width: int = 12) -> DataFrame:
    """The requests whose features are complete and finite."""
    finite = F.forall("features", lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return requests.filter((request_status(F.col("features"), width) == OK) & finite)


def churn_alerts(scored: DataFrame) -> DataFrame:
    """Requests by which a customer's prediction turns from stay to churn.

    ``scored`` has one row per request. A customer's requests are ordered by sent_at, then
    request_id, and each is compared with the one before; a first request raises no alert.
    """
    chained = previous_rows(scored, "uid", ["sent_at", "request_id"], ["request_id", "probability", "prediction"])
    turned = (F.col("prediction") == 1.0) & (F.col("previous.prediction") == 0.0)
    return chained.filter(turned).select(
        "request_id", "uid", "sent_at", "probability", F.col("previous.request_id").alias("previous_request_id"),
        F.col("previous.probability").alias("previous_probability"))


def quarantine(arrivals: DataFrame, width: int = 12) -> DataFrame:
    """request_id, uid, status, n_values for every request that cannot be scored."""
    status = request_status(F.col("features"), width).alias("status")
    return refused(arrivals.select("request_id", "uid", status, F.size("features").alias("n_values")))


def refused(judged: DataFrame) -> DataFrame:
    """The requests of ``judged`` (request_id, uid, status, n_values) that are not ok."""
    n_values = F.when(F.col("status") != "no_features", F.col("n_values")).cast("int")
    return judged.filter(F.col("status") != OK).select("request_id", "uid", "status", n_values.alias("n_values"))


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge scored requests into a table keyed by uid; the newest sent_at (then request_id) wins.

    A request that arrives after a newer one for the same customer never replaces it.
    """
    cols = ["uid", "request_id", "sent_at", "probability", "prediction"]
    both = current.select(*cols).unionByName(updates.select(*cols))
    return both.groupBy("uid").agg(
        F.max_by(F.struct(*cols[1:]), F.struct("sent_at", "request_id")).alias("r")
    ).select("uid", "r.*")


def outcomes_by_uid(scored: DataFrame) -> DataFrame:
    """Per uid: n_requests, n_ok, n_churn, churn_share, first_sent, last_sent."""
    return scored.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.count_if(F.col("prediction") == 1.0).alias("n_churn"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    ).select(
        "uid", "n_requests", "n_ok", "n_churn",
        F.try_divide(F.col("n_churn"), F.col("n_ok")).alias("churn_share"),
        "first_sent", "last_sent",
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def delay_seconds(sent: Column, received: Column) -> Column:
    return (F.unix_micros(received) - F.unix_micros(sent)) / F.lit(1_000_000.0)


def delay_quantiles(arrivals: DataFrame, probs=(0.5, 0.9, 0.99, 0.999),
                    accuracy: int = 10_000) -> DataFrame:
    """day, p, delay_s: approximate percentiles of arrival delay per UTC day of sending.

    ``percentile_approx`` keeps a mergeable sketch per day, so a day holding most requests is
    summarised map-side before the shuffle; rank error is about n / accuracy.
    """
    per_day = arrivals.groupBy(utc_day(F.col("sent_at")).alias("day")).agg(
        F.percentile_approx(delay_seconds(F.col("sent_at"), F.col("first_received")),
                            list(probs), accuracy).alias("q")
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return per_day.select(
        "day", F.inline(F.arrays_zip(probs_col.alias("p"), F.col("q").alias("delay_s")))
    )


def hourly_counts(arrivals: DataFrame) -> DataFrame:
    """hour_start, n_rows, n_requests, n_late (first arrival > 1 h after sending), n_retried."""
    late = (F.unix_micros("first_received") - F.unix_micros("sent_at")) > F.lit(3_600_000_000)
    return arrivals.groupBy(utc_hour_start(F.col("sent_at")).alias("hour_start")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("n_rows") > 1).alias("n_retried"),
    )


def latest_per_month(scored: DataFrame) -> DataFrame:
    """month, uid and prediction of each customer's last valid request in every month."""
    valid = scored.filter(F.col("status") == OK)
    return valid.groupBy(utc_month(F.col("sent_at")).alias("month"), "uid").agg(
        F.max_by("prediction", F.struct("sent_at", "request_id")).alias("prediction")
    )


def backtest(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare predictions (month, uid, prediction) with labels (uid, label) month by month.

    A customer without a label is unmatched, one with both labels is conflicting; repeated labels
    change nothing. One row per month: n_customers, n_unmatched, n_conflicting, the four cells of
    the confusion matrix of the others, and their accuracy (null without any).
    """
    known = labels.groupBy("uid").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    joined = predictions.join(known, "uid", "left")
    churn, agreed = F.col("prediction") == 1, F.col("low") == F.col("high")
    cells = {"tp": churn & (F.col("low") == 1), "fp": churn & (F.col("low") == 0),
             "fn": ~churn & (F.col("low") == 1), "tn": ~churn & (F.col("low") == 0)}
    counts = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("low").isNull()).alias("n_unmatched"),
        F.count_if(~agreed).alias("n_conflicting"),
        *[F.count_if(agreed & cell).alias(name) for name, cell in cells.items()],
    )
    right, judged = F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.withColumn("accuracy", F.try_divide(right, judged))
