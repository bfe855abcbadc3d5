"""Models learned from the readings: per-device drift curves, residual
anomalies and per-type alert cutoffs.

The drift fit is ordinary least squares on three regressors. It is solved
from sufficient statistics (sums of products), which Spark aggregates
partially on every executor, so a device with a huge share of the rows is
still one small merge instead of one huge task."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.constants import DRIFT_PERIOD_S, SENSOR_PROFILES, THRESHOLDS, SensorProfile
from fleetpulse.functions import breach, is_known_type
from fleetpulse.functions.readings import threshold_of


def drift_phase(period_s: float = DRIFT_PERIOD_S) -> Column:
    """2*pi*t/period for the event time t, with t reduced modulo the period
    in exact integer microseconds first so the angle keeps full precision."""
    period_us = int(round(period_s * 1_000_000))
    micros = F.pmod(F.unix_micros("event_time"), F.lit(period_us))
    return micros.cast("double") * F.lit(2.0 * math.pi / period_us)


def _baseline_of(profiles: Mapping[str, SensorProfile]) -> Column:
    return threshold_of("sensor_type", {t: p.baseline for t, p in profiles.items()})


def fit_rows(silver: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS) -> DataFrame:
    """Normal readings: known type, a number, not labelled ALERT, within the threshold."""
    return silver.where(
        is_known_type()
        & ~F.isnan("reading_value")
        & F.coalesce(F.col("status") != "ALERT", F.lit(True))
        & ~breach(thresholds=thresholds)
    )


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def device_drift_fit(
    silver: DataFrame,
    min_rows: int = 20,
    period_s: float = DRIFT_PERIOD_S,
    profiles: Mapping[str, SensorProfile] = SENSOR_PROFILES,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Per (device_id, sensor_type) with at least ``min_rows`` normal readings,
    fit ``value = b + c*sin(phase) + d*cos(phase)``. Returns the coefficients
    (``coef_c``, ``coef_d``) beside the profile columns so the fit can score
    rows; ``fit_profile`` selects the published columns.

    Values are shifted by the type's nominal baseline before summing, which
    keeps the sums of squares small and the residual sum exact enough."""
    phase = drift_phase(period_s)
    rows = fit_rows(silver, thresholds).select(
        "device_id",
        "sensor_type",
        (F.col("reading_value") - _baseline_of(profiles)).alias("y"),
        F.sin(phase).alias("s"),
        F.cos(phase).alias("c"),
        _baseline_of(profiles).alias("shift"),
    )
    s, c, y = F.col("s"), F.col("c"), F.col("y")
    sums = rows.groupBy("device_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n_fit"),
        F.first("shift").alias("shift"),
        F.sum(s).alias("Ss"),
        F.sum(c).alias("Sc"),
        F.sum(s * s).alias("Sss"),
        F.sum(s * c).alias("Ssc"),
        F.sum(c * c).alias("Scc"),
        F.sum(y).alias("Sy"),
        F.sum(s * y).alias("Ssy"),
        F.sum(c * y).alias("Scy"),
        F.sum(y * y).alias("Syy"),
    ).where(F.col("n_fit") >= min_rows)

    n = F.col("n_fit").cast("double")
    Ss, Sc, Sss, Ssc, Scc = (F.col(k) for k in ("Ss", "Sc", "Sss", "Ssc", "Scc"))
    Sy, Ssy, Scy = F.col("Sy"), F.col("Ssy"), F.col("Scy")
    det = _det3(n, Ss, Sc, Ss, Sss, Ssc, Sc, Ssc, Scc)
    b = F.try_divide(_det3(Sy, Ss, Sc, Ssy, Sss, Ssc, Scy, Ssc, Scc), det)
    cs = F.try_divide(_det3(n, Sy, Sc, Ss, Ssy, Ssc, Sc, Scy, Scc), det)
    cc = F.try_divide(_det3(n, Ss, Sy, Ss, Sss, Ssy, Sc, Ssc, Scy), det)
    fitted = sums.select(
        "device_id", "sensor_type", "n_fit", "shift", "Syy", "Sy", "Ssy", "Scy",
        b.alias("b0"), cs.alias("coef_c"), cc.alias("coef_d"),
    )
    ssr = F.col("Syy") - (F.col("b0") * F.col("Sy") + F.col("coef_c") * F.col("Ssy") + F.col("coef_d") * F.col("Scy"))
    return fitted.select(
        "device_id",
        "sensor_type",
        "n_fit",
        (F.col("b0") + F.col("shift")).alias("baseline"),
        F.sqrt(F.col("coef_c") ** 2 + F.col("coef_d") ** 2).alias("amplitude"),
        F.sqrt(F.try_divide(F.greatest(ssr, F.lit(0.0)), F.col("n_fit") - 3)).alias("resid_sigma"),
        "coef_c",
        "coef_d",
    )


def fit_profile(fits: DataFrame) -> DataFrame:
    return fits.select("device_id", "sensor_type", "n_fit", "baseline", "amplitude", "resid_sigma")


def drift_residual_anomalies(
    silver: DataFrame, fits: DataFrame, k: float = 2.5, period_s: float = DRIFT_PERIOD_S
) -> DataFrame:
    """Readings more than ``k`` residual sigmas from their device's drift curve.

    Every silver row of a fitted pair is scored. The join is on the fitted
    pair; Spark broadcasts the fits when small and otherwise sort-merges,
    splitting a skewed device's partition (AQE skew join)."""
    phase = drift_phase(period_s)
    scored = (
        silver.where(~F.isnan("reading_value"))
        .join(fits.select("device_id", "sensor_type", "baseline", "coef_c", "coef_d", "resid_sigma"),
              ["device_id", "sensor_type"], "inner")
        .withColumn(
            "fitted_value",
            F.col("baseline") + F.col("coef_c") * F.sin(phase) + F.col("coef_d") * F.cos(phase),
        )
        .withColumn("residual", F.col("reading_value") - F.col("fitted_value"))
        .withColumn("score", F.try_divide(F.abs("residual"), F.col("resid_sigma")))
    )
    return scored.where(F.col("score") > k).select(
        "device_id", "event_time", "sensor_type", "reading_value", "status", "fitted_value", "residual", "score"
    )


def alert_cutoff_fit(
    silver: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS, bucket_width: float = 1.0
) -> DataFrame:
    """Per sensor type, the value cutoff ``c`` minimising the errors of
    "ALERT exactly when value > c" (ties to the smallest ``c``).

    Errors at ``c`` are ALERTs at or below ``c`` plus others above it, which
    needs running counts over the sorted values. Readings are first reduced
    to one row per distinct value; running counts are then taken in two
    levels -- inside value buckets by a window, across buckets from a small
    table of bucket totals -- so no single task sorts a whole sensor type."""
    rows = silver.where(
        is_known_type() & F.col("status").isin("ALERT", "WARN", "OK") & ~F.isnan("reading_value")
    )
    per_value = rows.groupBy("sensor_type", "reading_value").agg(
        F.count_if(F.col("status") == "ALERT").alias("pos"),
        F.count_if(F.col("status") != "ALERT").alias("neg"),
    ).withColumn("bucket", F.floor(F.col("reading_value") / F.lit(bucket_width)))

    in_bucket = Window.partitionBy("sensor_type", "bucket").orderBy("reading_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_value = per_value.withColumn("cum_pos", F.sum("pos").over(in_bucket)).withColumn(
        "cum_neg", F.sum("neg").over(in_bucket)
    )

    buckets = per_value.groupBy("sensor_type", "bucket").agg(
        F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg")
    )
    earlier = Window.partitionBy("sensor_type").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("sensor_type")
    buckets = buckets.select(
        "sensor_type",
        "bucket",
        F.coalesce(F.sum("bpos").over(earlier), F.lit(0)).alias("pos_before"),
        F.coalesce(F.sum("bneg").over(earlier), F.lit(0)).alias("neg_before"),
        F.sum("bpos").over(whole).alias("n_pos"),
        F.sum("bneg").over(whole).alias("n_neg"),
    )
    scored = per_value.join(buckets, ["sensor_type", "bucket"]).select(
        "sensor_type",
        "reading_value",
        "n_pos",
        "n_neg",
        (
            F.col("pos_before") + F.col("cum_pos")
            + F.col("n_neg") - (F.col("neg_before") + F.col("cum_neg"))
        ).alias("errors"),
    )
    best = scored.groupBy("sensor_type").agg(
        F.min(F.struct("errors", "reading_value")).alias("best"),
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
    )
    return best.select(
        "sensor_type",
        F.col("best.reading_value").alias("cutoff"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        F.col("best.errors").cast("bigint").alias("n_errors"),
        threshold_of("sensor_type", thresholds).alias("threshold"),
    )
