"""Failure rates of models by month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def failure_rates(observations: DataFrame, failures: DataFrame, entities: DataFrame) -> DataFrame:
    """Disk-days, observed and failed disks and the annual failure percentage per model and period.

    Periods are months (``2018-03``) and years (``2018``); the model ``ALL`` sums all models.  Repeated
    observations of a disk on one day count once, as do repeated failures in a period; a disk counts as
    failed whether or not it was observed.  The facts are first reduced to one row per disk and month,
    whose set of days has at most 31 members, so no exact distinct count needs all rows of a model.
    """
    days = observations.select("ssd_key", F.col("observation_date").alias("day"), F.lit(0).alias("failed"),
                               F.col("observation_date").alias("date"))
    fails = failures.select("ssd_key", F.lit(None).cast("date").alias("day"), F.lit(1).alias("failed"),
                            F.col("failure_date").alias("date"))
    months = (days.unionByName(fails).groupBy("ssd_key", F.date_format("date", "yyyy-MM").alias("period"))
              .agg(F.size(F.collect_set("day")).cast("long").alias("days"), F.max("failed").alias("failed")))
    years = (months.groupBy("ssd_key", F.left("period", F.lit(4)).alias("period"))
             .agg(F.sum("days").alias("days"), F.max("failed").alias("failed")))
    named = months.unionByName(years).join(entities.select("ssd_key", "model_code"), "ssd_key")
    sums = (named.rollup("period", "model_code")
            .agg(F.sum("days").alias("disk_days"), F.count_if(F.col("days") > 0).alias("observed_disks"),
                 F.sum("failed").alias("failed_disks"), F.grouping_id().alias("summed")).where("summed < 3"))
    return sums.select(F.when(F.col("summed") == 1, F.lit("ALL")).otherwise(F.col("model_code")).alias("model_code"), "period",
                       "disk_days", "observed_disks", "failed_disks",
                       F.try_divide(F.col("failed_disks") * F.lit(36500.0), F.col("disk_days")).alias("annual_failure_pct"))
