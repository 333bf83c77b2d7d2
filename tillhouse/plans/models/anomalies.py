"""Anomaly detection on each customer's daily login activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, when

from tillhouse.functions.money import total
from tillhouse.functions.times import day_of
from tillhouse.plans.logins.activity import attempts
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop

BAND_HOURS = 4
BANDS = [f"from_hour_{hour}" for hour in range(0, 24, BAND_HOURS)]
# Prior weights, in days and attempts, for smoothing each customer's baseline toward the global average.
PRIOR_DAYS = 5
PRIOR_ATTEMPTS = 10
# This threshold corresponds to a likelihood ratio of about 20,000 for changed behavior over the customer's baseline.
ANOMALY_SCORE = 10.0


def _poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Compute the log-likelihood ratio of a Poisson count: 0 at the expected value, increasing with the deviation."""
    return (
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        - observed
        + expected
    )


def score_login_days(logins: DataFrame) -> DataFrame:
    """Return one row per customer and day with attempts, scored against that customer's leave-one-out baseline.

    The three scores are log-likelihood ratios, so they are additive. The volume and failure scores are
    one-sided: they are 0 unless the count exceeds the baseline.
    """
    hour_band = (F.hour("attempted_at") / BAND_HOURS).cast("int")
    daily_counts = materialize(
        attempts(logins)
        .groupBy("customer_id", day_of("attempted_at").alias("day"))
        .agg(
            lit(1).alias("days"),
            count("*").alias("attempts"),
            count_if(~col("login_successful")).alias("failures"),
            *[
                count_if(hour_band == index).alias(name)
                for index, name in enumerate(BANDS)
            ],
        )
    )
    global_totals = daily_counts.agg(
        *[total(name).alias(name) for name in ("days", "attempts", "failures", *BANDS)]
    ).first()

    def estimate_baseline(
        numerator: str, denominator: str, prior_weight: int
    ) -> Column:
        # Each window partition has at most one row per calendar day.
        customer_window = Window.partitionBy("customer_id")
        other_numerator, other_denominator = (
            F.sum(name).over(customer_window) - col(name)
            for name in (numerator, denominator)
        )
        return (
            other_numerator
            + prior_weight
            * (global_totals[numerator] + 1)
            / (global_totals[denominator] + 2)
        ) / (other_denominator + prior_weight)

    attempt_count = col("attempts")
    failure_count = col("failures")
    expected_attempts = col("usual_attempts")
    expected_failures = attempt_count * col("usual_failure_rate")
    failure_llr = _poisson_log_likelihood_ratio(
        failure_count, expected_failures
    ) + _poisson_log_likelihood_ratio(
        attempt_count - failure_count, attempt_count - expected_failures
    )
    scores = {
        "volume_score": when(
            attempt_count > expected_attempts,
            _poisson_log_likelihood_ratio(attempt_count, expected_attempts),
        ).otherwise(0.0),
        "failure_score": when(failure_count > expected_failures, failure_llr).otherwise(
            0.0
        ),
        "hours_score": sum(
            _poisson_log_likelihood_ratio(
                col(name),
                attempt_count * estimate_baseline(name, "attempts", PRIOR_ATTEMPTS),
            )
            for name in BANDS
        ),
    }
    baselines = {
        "usual_attempts": estimate_baseline("attempts", "days", PRIOR_DAYS),
        "usual_failure_rate": estimate_baseline("failures", "attempts", PRIOR_ATTEMPTS),
    }
    return (
        daily_counts.withColumns(baselines)
        .withColumns(scores)
        .select("customer_id", "day", "attempts", "failures", *baselines, *scores)
        .withColumn("score", sum(map(col, scores)))
        .withColumn("is_anomaly", col("score") >= ANOMALY_SCORE)
    )


def login_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer's daily activity against their baseline login hours, volume and failure rate."""
    return score_login_days(Shop.at(spark, source)["login_attempts"])
