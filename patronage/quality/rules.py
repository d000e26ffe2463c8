"""Validation rules for source IDs, dates, amounts and codes, and quarantining of rows that violate them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import sum_counts
from patronage.functions.dates import parse_date
from patronage.functions.labels import normalize_salutation_code
from patronage.functions.money import is_valid_amount
from patronage.functions.text import (
    clean_customer_id,
    id_from_reference,
    is_well_formed_id,
)
from patronage.operators.reshape import union_with_label
from patronage.paths import SharedPath
from patronage.quality.profile import row_counts
from patronage.session import run_concurrently
from patronage.settings import SALUTATIONS
from patronage.sources.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, typed
from patronage.sources.tables import COUNTRY_PARTITION_COLUMNS, replace_table

ID_COLUMNS = {"customer_id": clean_customer_id, "customer_reference": id_from_reference}
FLAG_COLUMNS = ("marketing_consent", "is_primary")


def broken_rules(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column that has a rule to an expression returning the violated rule's name, or null if valid."""
    rules = {}
    for name in columns:
        value = F.col(name)
        if name in ID_COLUMNS:
            is_malformed = ~is_well_formed_id(ID_COLUMNS[name](value))
            rules[name] = F.when(value.isNull(), "missing_id").when(
                is_malformed, "bad_id"
            )
        elif name in DATE_COLUMNS:
            rules[name] = F.when(
                value.isNotNull() & parse_date(value).isNull(), "bad_date"
            )
        elif name in AMOUNT_COLUMNS:
            rules[name] = F.when(~is_valid_amount(value), "bad_amount")
        elif name in FLAG_COLUMNS:
            rules[name] = F.when(~value.isin("Y", "N"), "bad_code")
        elif name == "salutation":
            rules[name] = F.when(
                ~normalize_salutation_code(value).isin(*SALUTATIONS), "bad_code"
            )
    return rules


def has_violation(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if a raw row has an invalid value in any of ``columns``."""
    return F.coalesce(*broken_rules(columns).values()).isNotNull()


def format_violations(columns: Sequence[str]) -> Column:
    """Format a row's violations as a string, such as ``transaction_date: bad_date, tax1: bad_amount``."""
    return F.concat_ws(
        ", ",
        *(
            F.concat(F.lit(f"{name}: "), rule)
            for name, rule in broken_rules(columns).items()
        ),
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that pass all rules, converted to the typed schema."""
    return typed(raw.filter(~has_violation(raw.columns)))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and an added ``broken_rules`` column."""
    return raw.filter(has_violation(raw.columns)).withColumn(
        "broken_rules", format_violations(raw.columns)
    )


def violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule violation, with its table, row, column and raw value."""

    def find_table_violations(raw: DataFrame) -> DataFrame:
        check_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                rule.alias("rule"),
                F.col(name).alias("raw_value"),
            )
            for name, rule in broken_rules(raw.columns).items()
        ]
        check_results = raw.filter(has_violation(raw.columns)).select(
            "row_seq", "country_code", F.inline(F.array(*check_structs))
        )
        failed_checks = check_results.filter(F.col("rule").isNotNull())
        return failed_checks.select(
            "row_seq", "column_name", "country_code", "rule", "raw_value"
        )

    return union_with_label(
        {table: find_table_violations(raw) for table, raw in raw_tables.items()},
        "source_table",
    )


def validate_and_quarantine(
    raw_tables: Mapping[str, DataFrame], folder: SharedPath
) -> DataFrame:
    """Split each source into the ``accepted`` and ``quarantined`` folders, overwriting existing tables.

    The ``accepted`` folder can then be used as the input root of any job.
    Returns, per source and country, the input row count, the row count of each written split and a status.
    """
    splits = {"accepted": accepted_rows, "quarantined": quarantined_rows}
    write_tasks = {
        (split, table): partial(
            replace_table,
            filter_fn(raw),
            folder / split / f"{table}.parquet",
            COUNTRY_PARTITION_COLUMNS,
        )
        for table, raw in raw_tables.items()
        for split, filter_fn in splits.items()
    }
    written_tables = dict(
        zip(write_tasks, run_concurrently(folder.spark, write_tasks.values()))
    )
    tables_by_stage = {"read": raw_tables} | {
        split: {table: written_tables[split, table] for table in raw_tables}
        for split in splits
    }
    counts = union_with_label(
        {
            stage: row_counts(tables, "counted_table")
            for stage, tables in tables_by_stage.items()
        },
        "side",
    )

    is_same_table = F.col("counted_table") == F.col("source_table")
    exploded_counts = counts.withColumn(
        "source_table", F.explode(F.lit(list(raw_tables)))
    )
    totals = exploded_counts.groupBy("source_table", "country_code").agg(
        *(
            sum_counts("row_count", is_same_table & (F.col("side") == stage)).alias(
                f"rows_{stage}"
            )
            for stage in tables_by_stage
        )
    )
    status = F.when(F.col("rows_read") == 0, "missing").when(
        F.col("rows_quarantined") == 0, "clean"
    )
    return totals.withColumn("status", status.otherwise("dirty"))
