"""Run-metric alarms and job-metric rollups.

Alarms are evaluated per job over epoch-aligned tumbling periods; a period
without rows gives no row, so it never fires.  The same aggregates serve
batch tables and streams (see ``lotmark.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = "300 seconds"

# Longest allowed invocation per job, in milliseconds; a period fires at or
# above its job's threshold.
DURATION_THRESHOLDS_MS = {"producer": 48000, "consumer": 24000}


def _threshold_col():
    expr = None
    for job, ms in DURATION_THRESHOLDS_MS.items():
        cond = F.col("job") == job
        expr = F.when(cond, F.lit(ms)) if expr is None else expr.when(cond, F.lit(ms))
    return expr


def _window_cols(w="__w"):
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def error_alarm(metrics: DataFrame, period: str = PERIOD) -> DataFrame:
    """Per job and period with non-null errors: their sum, breached when >= 1."""
    m = metrics.where(F.col("errors").isNotNull())
    agg = m.groupBy("job", F.window("ts", period).alias("__w")).agg(F.sum("errors").cast("bigint").alias("errors"))
    return agg.select("job", *_window_cols(), "errors", (F.col("errors") >= 1).alias("breached"))


def duration_alarm(metrics: DataFrame, period: str = PERIOD) -> DataFrame:
    """Per known job and period with a duration: the longest, breached at the threshold."""
    m = metrics.where(F.col("duration_ms").isNotNull() & F.col("job").isin(*DURATION_THRESHOLDS_MS))
    agg = m.groupBy("job", F.window("ts", period).alias("__w")).agg(F.max("duration_ms").alias("max_ms"))
    return agg.select("job", *_window_cols(), "max_ms", (F.col("max_ms") >= _threshold_col()).alias("breached"))


def alarm_rows(agg: DataFrame, period: str = PERIOD) -> DataFrame:
    """Per job, period and alarm with a value: the sum of errors and the longest duration."""
    rows = F.array(
        F.struct(F.lit("errors").alias("alarm"), F.col("errors").alias("value"),
                 (F.col("errors") >= 1).alias("breached")),
        F.struct(F.lit("duration").alias("alarm"),
                 F.when(F.col("job").isin(*DURATION_THRESHOLDS_MS), F.col("max_ms")).alias("value"),
                 (F.col("max_ms") >= _threshold_col()).alias("breached")),
    )
    end = F.col("window_start") + F.expr(f"interval {period}")
    out = agg.select("job", "window_start", end.alias("window_end"), F.inline(rows))
    return out.where(F.col("value").isNotNull())


def duration_outliers(metrics: DataFrame, k: float = 5.0) -> DataFrame:
    """Invocations slower than median + k * MAD of their job (exact order statistics).

    median is the ceil(n/2)-th smallest duration and MAD the ceil(n/2)-th
    smallest absolute deviation from it.  ``percentile_disc`` counts the rows
    of each distinct duration, map-side first; the jobs' time limits, in whole
    milliseconds, bound how many there are.
    """
    d = metrics.where(F.col("duration_ms").isNotNull())
    med = d.groupBy("job").agg(F.count(F.lit(1)).alias("__n"),
                               F.expr("percentile_disc(0.5) within group (order by duration_ms)").alias("median_ms"))
    dev = d.join(med, "job").withColumn("__dev", F.abs(F.col("duration_ms") - F.col("median_ms")))
    mad = dev.groupBy("job").agg(F.expr("percentile_disc(0.5) within group (order by __dev)").alias("mad_ms"))
    stats = med.join(mad, "job")
    out = d.join(stats, "job").where(F.col("duration_ms") > F.col("median_ms") + k * F.col("mad_ms"))
    return out.select("job", "ts", "duration_ms", F.col("median_ms").cast("bigint").alias("median_ms"),
                      F.col("mad_ms").cast("bigint").alias("mad_ms"))
