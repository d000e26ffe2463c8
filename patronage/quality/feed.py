"""Transaction feed monitoring: late-arriving rows and daily volume anomalies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import half_year_start
from patronage.operators.ordering import RunningAggregate, add_running_aggregates
from patronage.operators.reshape import explode_date_range
from patronage.plans.accounts import filter_until
from patronage.workspace import materialize

BASELINE_WEEKS = 5
ANOMALY_FACTOR = 2


def find_late_arrivals(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return transactions that arrived after a later-dated one in the same country, with the delay in days.

    The first ``row_seq`` of each date is enough to identify late rows. Only the late rows and each date's
    first row are sorted, so the on-time majority of the table is never shuffled.
    """
    transaction_date = F.col("transaction_date")
    latest_date = F.col("latest_date_before")
    row_seq = F.col("row_seq")
    later_dates_window = (
        Window.partitionBy("country_code")
        .orderBy(transaction_date.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_seq_by_date = (
        filter_until(transactions, as_of)
        .groupBy("country_code", transaction_date)
        .agg(F.min(row_seq).alias("opened"))
    )
    # Safe to broadcast: one row per country and valid date, regardless of table size.
    date_lookup = F.broadcast(
        first_seq_by_date.withColumn(
            "overtaken", F.min("opened").over(later_dates_window)
        )
    )
    first_or_late_rows = transactions.join(
        date_lookup, ["country_code", "transaction_date"]
    ).filter((row_seq == F.col("opened")) | (row_seq > F.col("overtaken")))
    candidates = materialize(
        first_or_late_rows.select(
            row_seq, "country_code", transaction_date, "net_amount"
        )
    )
    with_latest_date = add_running_aggregates(
        candidates,
        ["country_code"],
        [row_seq],
        latest_date_before=RunningAggregate.max(transaction_date),
    )
    return with_latest_date.filter(transaction_date < latest_date).select(
        "row_seq",
        "country_code",
        transaction_date,
        latest_date,
        F.datediff(latest_date, transaction_date).alias("days_late"),
        (transaction_date < half_year_start(latest_date)).alias("earlier_half_year"),
        "net_amount",
    )


def detect_volume_anomalies(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Flag each country's daily row count against the median for the same weekday over the previous five weeks."""
    daily_counts = transactions.groupBy(
        "country_code", F.col("transaction_date").alias("sales_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("gross_amount").isNull()).alias("null_net_rows"),
    )
    countries = transactions.select("country_code").distinct()
    date_spine = explode_date_range(
        countries, "sales_date", first_day - timedelta(weeks=BASELINE_WEEKS), last_day
    )
    filled_counts = date_spine.join(
        daily_counts, ["country_code", "sales_date"], "left"
    ).fillna(0, ["row_count", "null_net_rows"])

    weekday_window = Window.partitionBy(
        "country_code", F.dayofweek("sales_date")
    ).orderBy("sales_date")
    prior_counts = F.collect_list("row_count").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_count")
    flag = F.when(row_count * ANOMALY_FACTOR < baseline, "low").when(
        row_count > baseline * ANOMALY_FACTOR, "high"
    )
    return (
        filled_counts.withColumn(
            "usual_count", F.get(F.sort_array(prior_counts), BASELINE_WEEKS // 2)
        )
        .filter(F.col("sales_date") >= first_day)
        .withColumn("flag", flag.otherwise("normal"))
    )
