"""Definitions of the three export jobs: their inputs, transformations, output schemas and reports."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from patronage.plans import customers, rfm
from patronage.plans.accounts import ACCOUNT_KEYS, order_totals
from patronage.quality.profile import validate_analysis
from patronage.settings import Settings
from patronage.sources import Sources
from patronage.sources.exports import ExportSpec
from patronage.sources.schemas import (
    ADDRESSES,
    ADVERTISING,
    AMOUNT_COLUMNS,
    EMAILS,
    GROUPS,
    PREFERENCES,
    SOURCE_COLUMNS,
    TRANSACTIONS,
)

Tables = Mapping[str, DataFrame]
ORDERS = "orders"

ANALYSIS_EXPORT = ExportSpec(
    "customer_analysis",
    "customer_id string, order_id string, salutation string, first_name string, last_name string, "
    "age_group string, city string, registration_date date, source_name string, channel_type string, "
    "order_date date, total_net_sales decimal(18,2), last_advertising_date date, "
    "last_advertising_media string, country string",
    order=("order_id IS NULL", "customer_id", "order_id"),
)
SEGMENT_EXPORT = ExportSpec(
    "rfm_segments",
    "customer_id string, email_type string, registration_date date, frequency bigint, monetary decimal(18,2), "
    "recency date, freq_3to5_years bigint, monetary_3to5_years decimal(18,2), freq_last_2_years bigint, "
    "monetary_last_2_years decimal(18,2), freq_5_years bigint, monetary_5_years decimal(18,2), "
    "recency_days int, m_score int, f_score int, r_score int, mf_score int, customer_segment string, "
    "customer_group string",
)
GROUP_EXPORT = ExportSpec(
    "customer_groups", "customer_id string, customer_group string"
)


@dataclass(frozen=True)
class ExportJob:
    """An export job definition. ``needs`` lists the required columns of each source; no others are read.

    ``plan`` receives the source tables by name. When a run shares order-level aggregates between jobs,
    ``ORDERS`` is used instead of the transactions.
    """

    name: str
    export: ExportSpec
    needs: Mapping[str, Sequence[str]]
    plan: Callable[[Tables, Settings], DataFrame]
    reports: Mapping[str, Callable[[DataFrame], DataFrame]]
    last_day: Callable[[Settings], date | None] = lambda settings: None

    def read(
        self, sources: Sources, countries: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read the typed inputs for the given countries (default: all), excluding transactions after ``last_day``."""
        tables = sources.typed_tables(self.needs, countries)
        if cutoff_date := self.last_day(sources.settings):
            tables[TRANSACTIONS] = sources.dated(
                TRANSACTIONS, date.min, cutoff_date, self.needs[TRANSACTIONS], countries
            )
        return tables


def aggregate_shared_orders(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate to one row per account and order number, with the metrics the customer and segmentation jobs need."""
    return rfm.compute_order_metrics(transactions, settings.as_of, *order_totals())


def _build_customer_analysis(tables: Tables, settings: Settings) -> DataFrame:
    common_args = tables[ADVERTISING], settings, tables[EMAILS]
    if ORDERS not in tables:
        return customers.analysis(tables[ADDRESSES], tables[TRANSACTIONS], *common_args)
    orders = tables[ORDERS].selectExpr(
        *ACCOUNT_KEYS, "order_number AS order_id", "order_date", "order_value"
    )
    return customers.build_analysis_from_orders(tables[ADDRESSES], orders, *common_args)


def _build_rfm_segments(tables: Tables, settings: Settings) -> DataFrame:
    common_args = tables[PREFERENCES], tables[GROUPS], settings
    if ORDERS not in tables:
        return rfm.segments(tables[ADDRESSES], tables[TRANSACTIONS], *common_args)
    return rfm.build_segments_from_orders(
        tables[ADDRESSES], tables[ORDERS], *common_args
    )


def _build_customer_groups(tables: Tables, settings: Settings) -> DataFrame:
    return rfm.compute_customer_groups(
        rfm.score_customers(tables[ADDRESSES], tables[TRANSACTIONS], settings)
    )


_SCORED_TRANSACTION_COLUMNS = (
    "order_number",
    "customer_reference",
    "transaction_date",
    *AMOUNT_COLUMNS,
)

CUSTOMER_JOB = ExportJob(
    name="customer",
    export=ANALYSIS_EXPORT,
    needs={
        table: SOURCE_COLUMNS[table]
        for table in (ADDRESSES, TRANSACTIONS, EMAILS, ADVERTISING)
    },
    plan=_build_customer_analysis,
    reports={"validation": validate_analysis, "summary": customers.sales_summary},
)
RFM_JOB = ExportJob(
    name="rfm",
    export=SEGMENT_EXPORT,
    needs={
        ADDRESSES: ("customer_id", "registration_date"),
        TRANSACTIONS: _SCORED_TRANSACTION_COLUMNS,
        PREFERENCES: SOURCE_COLUMNS[PREFERENCES],
        GROUPS: SOURCE_COLUMNS[GROUPS],
    },
    plan=_build_rfm_segments,
    reports={"summary": rfm.distribution},
    last_day=lambda settings: rfm.legacy_cutoff(settings) if settings.legacy else None,
)
GROUPS_JOB = ExportJob(
    name="groups",
    export=GROUP_EXPORT,
    needs={ADDRESSES: ("customer_id",), TRANSACTIONS: _SCORED_TRANSACTION_COLUMNS},
    plan=_build_customer_groups,
    reports={"summary": partial(rfm.distribution, label="customer_group")},
)
