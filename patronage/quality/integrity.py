"""Key integrity and reconciliation reports on rows and sales dropped or duplicated between sources and exports.

Each report is computed from per-account totals, which avoids running the joins it describes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.functions.money import sum_money
from patronage.operators.reshape import union_with_label
from patronage.plans.accounts import ACCOUNT_KEYS, compute_legacy_multipliers
from patronage.sources.schemas import ADDRESSES, EMAILS, TRANSACTIONS


def _count_table_rows(table: str, weight: Column) -> Column:
    return sum_counts(weight, F.col("source_table") == table).alias(table)


def check_key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null IDs, duplicate keys, orphan accounts and absent customers per typed source and country."""
    keys = union_with_label(
        {table: df.select(*ACCOUNT_KEYS) for table, df in tables.items()},
        "source_table",
    )
    per_account = keys.groupBy(*ACCOUNT_KEYS).agg(
        *(_count_table_rows(table, F.lit(1)) for table in tables)
    )
    has_id = F.col("customer_id").isNotNull()
    per_source = per_account.withColumn(
        "is_customer", has_id & (F.col(ADDRESSES) > 0)
    ).unpivot([*ACCOUNT_KEYS, "is_customer"], list(tables), "source_table", "rows")
    row_count = F.col("rows")
    is_present = has_id & (row_count > 0)
    is_orphan = is_present & ~F.col("is_customer")
    key_stats = per_source.groupBy("source_table", "country_code").agg(
        sum_counts(row_count, ~has_id).alias("null_id_rows"),
        F.count_if(is_present).alias("accounts"),
        F.count_if(has_id & (row_count > 1)).alias("multi_row_accounts"),
        F.max(F.when(has_id, row_count).otherwise(0)).alias("max_rows"),
        F.count_if(is_orphan).alias("orphan_accounts"),
        sum_counts(row_count, is_orphan).alias("orphan_rows"),
        F.count_if(F.col("is_customer") & (row_count == 0)).alias("absent_customers"),
    )
    return key_stats.filter(F.col("null_id_rows") + F.col("accounts") > 0)


def count_rows_by_stage(tables: Mapping[str, DataFrame], cutoff: date) -> DataFrame:
    """Count rows per country in each typed source, after the cutoff filter, in the detail table and in both exports."""
    orders = (
        tables[TRANSACTIONS]
        .groupBy(*ACCOUNT_KEYS, "order_number")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("transaction_date") <= cutoff).alias("until_cutoff"),
        )
    )
    counts_by_table = {
        table: df.select(*ACCOUNT_KEYS, F.lit(1).alias("rows"))
        for table, df in tables.items()
    }
    counts_by_table[TRANSACTIONS] = orders.drop("order_number")
    per_account = (
        union_with_label(counts_by_table, "source_table")
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            *(_count_table_rows(table, F.col("rows")) for table in tables),
            F.sum("until_cutoff").alias("until_cutoff"),
            F.count_if(F.col("source_table") == TRANSACTIONS).alias("orders"),
        )
    )

    def at_least_one(name: str) -> Column:
        return F.greatest(name, F.lit(1))

    is_customer = F.col("customer_id").isNotNull() & (F.col(ADDRESSES) > 0)
    fan_out = F.when(
        is_customer, at_least_one(EMAILS) * at_least_one(TRANSACTIONS)
    ).otherwise(1)
    per_country = per_account.groupBy("country_code").agg(
        *(sum_counts(table).alias(table) for table in tables),
        sum_counts("until_cutoff").alias("transactions_until_cutoff"),
        sum_counts(F.col(ADDRESSES) * fan_out).alias("customer_detail"),
        sum_counts(at_least_one("orders"), is_customer).alias("customer_analysis"),
        F.count_if(is_customer).alias("rfm_segments"),
    )
    return per_country.unpivot("country_code", None, "stage", "row_count")


def reconcile_sales(
    addresses: DataFrame, transactions: DataFrame, emails: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile source net sales with the totals of both exports and the legacy export, per country."""
    transaction_date = F.col("transaction_date")
    per_account = transactions.groupBy(*ACCOUNT_KEYS).agg(
        sum_money("net_amount").alias("net"),
        sum_money("net_amount", transaction_date.isNull()).alias("undated"),
        sum_money("net_amount", transaction_date > as_of).alias("future"),
        sum_money("net_amount", transaction_date <= as_of).alias("scored"),
    )
    has_null_id = F.col("customer_id").isNull()
    is_customer = F.col("multiplier").isNotNull()
    return (
        per_account.join(
            compute_legacy_multipliers(addresses, emails), ACCOUNT_KEYS, "left"
        )
        .groupBy("country_code")
        .agg(
            sum_money("net").alias("source_net"),
            sum_money("net", has_null_id).alias("no_id_net"),
            sum_money("net", ~has_null_id & ~is_customer).alias("orphan_net"),
            sum_money("net", is_customer).alias("analysis_net"),
            sum_money("undated", is_customer).alias("undated_net"),
            sum_money("future", is_customer).alias("future_net"),
            sum_money("scored", is_customer).alias("rfm_net"),
            sum_money(F.col("net") * F.col("multiplier")).alias("inflated_net"),
        )
    )
