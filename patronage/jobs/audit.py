"""Audit a run's published output by reading back the export files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import sum_money
from patronage.jobs.export_jobs import ANALYSIS_EXPORT, SEGMENT_EXPORT
from patronage.operators.reshape import union_with_label
from patronage.plans.accounts import ACCOUNT_KEYS
from patronage.sources.exports import ExportFolder


def read_exported_totals(output: ExportFolder, countries: Collection[str]) -> DataFrame:
    """Return the row count and net sales per country for the analysis and segment exports."""
    amounts_by_export = {
        export.name: output.read(export, countries).select(
            "country_code", F.col(amount_col).alias("money")
        )
        for export, amount_col in (
            (ANALYSIS_EXPORT, "total_net_sales"),
            (SEGMENT_EXPORT, "monetary"),
        )
    }
    return (
        union_with_label(amounts_by_export, "output_name")
        .groupBy("country_code", "output_name")
        .agg(F.count("*").alias("row_count"), sum_money("money").alias("money_total"))
    )


def read_exported_customers(
    output: ExportFolder, countries: Collection[str]
) -> DataFrame:
    """Join each customer's name, row count and sales from the analysis export to their exported segment and group."""
    sales = (
        output.read(ANALYSIS_EXPORT, countries)
        .groupBy(*ACCOUNT_KEYS, "last_name")
        .agg(
            F.count("*").alias("analysis_rows"),
            sum_money("total_net_sales").alias("total_sales"),
        )
    )
    segments = output.read(SEGMENT_EXPORT, countries).select(
        *ACCOUNT_KEYS, "customer_segment", "customer_group"
    )
    return sales.join(segments, ACCOUNT_KEYS)
