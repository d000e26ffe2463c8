"""Test that the export job optimizations skip unnecessary work without changing results."""

from pyspark.sql import functions as F

from patronage.operators import joins
from patronage.quality.profile import validate_analysis
from patronage.reporting import create_local_df
from tests.shop import collect_sorted_rows

ORDER_SCHEMA = "country_code string, customer_id string, order_id string, city string"


def test_empty_salt_bucket_adds_no_unmatched_row_for_skewed_parent(spark, monkeypatch):
    monkeypatch.setattr(joins, "CHILDREN_PER_SHARE", 2)
    parent_df = create_local_df(spark, [(1, "a")], "k int, name string")
    child_df = create_local_df(spark, [(1, None)] * 9, "k int, n int")
    assert (
        collect_sorted_rows(joins.join_child_tables(parent_df, ["k"], child_df))
        == [(1, None, "a")] * 9
    )


def test_validation_skips_optional_columns_when_order_keys_are_unique(spark):
    orders_df = create_local_df(
        spark, [("F01", "1", "A", None), ("F01", "1", "B", "Ulm")], ORDER_SCHEMA
    ).repartition(2)
    result = validate_analysis(
        orders_df.withColumn(
            "note", F.raise_error("the column was read").cast("string")
        )
    )
    assert collect_sorted_rows(result.filter("column_name = 'city'")) == [
        ("F01", "city", False, 1, 2, 0)
    ]


def test_rows_with_same_order_key_are_duplicates_only_if_all_columns_match(spark):
    orders_df = create_local_df(
        spark,
        [("F01", "1", "A", city) for city in ("Ulm", "Ulm", "Bonn", None)],
        ORDER_SCHEMA,
    )
    for df in (orders_df, orders_df.drop("order_id")):
        assert collect_sorted_rows(
            validate_analysis(df).filter("column_name = 'city'")
        ) == [("F01", "city", False, 1, 4, 1)]
