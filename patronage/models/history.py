"""Point-in-time customer features shared by all behaviour models.

An *observation* is a row with an account and a ``day``. Its features come from strictly earlier days, so a model
can be trained on past observations without data leakage. Undated rows are never used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.advertising.contacts import contacts
from patronage.functions.money import from_cents, to_cents
from patronage.operators.reshape import union_all
from patronage.operators.spreading import spread
from patronage.plans import customers
from patronage.plans.accounts import ACCOUNT_KEYS, group_by_account
from patronage.settings import Settings
from patronage.workspace import materialize

HALF_LIVES_DAYS = (45, 180, 720)
MAX_RECENCY_DAYS = 3650
# Recent spending above this indicates a trade or collective account, which gets a separate coefficient.
BULK_SPENDING_THRESHOLD = 5000


class CustomerHistory:
    """Customer profiles and daily activity, computed once and reused for any number of observations."""

    def __init__(
        self,
        addresses: DataFrame,
        transactions: DataFrame,
        advertising: DataFrame,
        settings: Settings,
    ) -> None:
        self.settings = settings
        self.profiles = customers.profiles(addresses, settings, customers.has_consent())
        events = union_all(
            [
                transactions.select(
                    *ACCOUNT_KEYS, F.col("transaction_date").alias("day"), "net_amount"
                ),
                contacts(advertising).withColumnRenamed("contact_date", "day"),
            ]
        )
        daily_activity = group_by_account(events, "day").agg(
            F.bool_or(F.col("media_code").isNull()).alias("traded"),
            (F.count_if(F.col("net_amount") > 0) > 0).cast("int").alias("purchases"),
            F.sum(to_cents("net_amount")).alias("cents"),
            F.count("media_code").alias("contacts"),
        )
        self.activity = materialize(daily_activity).filter(F.col("day").isNotNull())
        self._active_days = self.activity.count()

    def by_customer(self, df: DataFrame) -> DataFrame:
        """Repartition by account, sizing the partition count from the number of activity rows."""
        return spread(df, ACCOUNT_KEYS, self._active_days)

    def everyone_on(self, *days: date) -> DataFrame:
        """Return one observation per customer for each of the given days."""
        return self.profiles.select(
            *ACCOUNT_KEYS, F.explode(F.lit(list(days))).alias("day")
        )

    def describe(self, observations: DataFrame, days_ahead: int = 0) -> DataFrame:
        """Add profile columns and historical aggregates to the observations, keeping only known customers.

        ``days_ahead`` adds the target ``later_net``, the net sales over that many days after the observation.
        An account has at most one activity row per calendar day, which bounds the size of each window.
        """
        account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("day_number")
        prior_window = account_window.rangeBetween(Window.unboundedPreceding, -1)

        def days_since(day_agg: Column) -> Column:
            return F.col("day_number") - day_agg.over(prior_window)

        transaction_day = F.when(F.col("traded"), F.col("day_number"))
        aggregates = {
            "days_since_trade": days_since(F.max(transaction_day)),
            "days_since_first_trade": days_since(F.min(transaction_day)),
            "days_since_contact": days_since(
                F.max(F.when(F.col("contacts") > 0, F.col("day_number")))
            ),
            "past_trades": F.count(transaction_day).over(prior_window),
            "past_purchases": F.sum("purchases").over(prior_window),
            "past_net": from_cents(F.sum("cents").over(prior_window)),
        }
        amounts = {
            "purchases": F.col("purchases"),
            "net": F.col("cents") / 100,
            "contacts": F.col("contacts"),
        }
        # An exponentially decayed sum equals a running total with growing weights, divided by the current weight.
        for half_life in HALF_LIVES_DAYS:
            weight = F.exp(F.col("day_number") * (math.log(2) / half_life))
            for name, value in amounts.items():
                aggregates[f"{name}_{half_life}"] = F.try_divide(
                    F.sum(value * weight).over(prior_window), weight
                )
        if days_ahead:
            aggregates["later_net"] = from_cents(
                F.sum("cents").over(account_window.rangeBetween(1, days_ahead))
            )

        day_number = F.datediff("day", F.lit(self.settings.as_of))
        # Repartition first so that only the few daily columns are shuffled, not all the derived weighted amounts.
        timeline = self.by_customer(
            union_all([observations, self.activity])
        ).withColumn("day_number", day_number)
        enriched = timeline.withColumns(aggregates).filter(F.col("traded").isNull())
        return enriched.select(*observations.columns, *aggregates).join(
            self.by_customer(self.profiles), ACCOUNT_KEYS
        )

    def features(self) -> dict[str, Column]:
        """Return feature expressions by name, to be evaluated on the output of ``describe``."""
        return {
            **self.behaviour(),
            "has_consent": F.col("has_consent"),
            "is_company": F.col("salutation").startswith("Company"),
            **one_hot_encode(
                "source_name", [rule.name for rule in self.settings.source_rules]
            ),
            **one_hot_encode("age_group", self.settings.age_bins.labels),
        }

    def behaviour(self) -> dict[str, Column]:
        """Return the time-varying subset of ``features``."""

        def cap_days(value: Column | str) -> Column:
            return F.least(value, F.lit(MAX_RECENCY_DAYS))

        decayed = [
            f"{name}_{half_life}"
            for name in ("purchases", "net", "contacts")
            for half_life in HALF_LIVES_DAYS
        ]
        return {
            "never_traded": F.col("days_since_trade").isNull(),
            "years_since_trade": cap_days("days_since_trade") / 365,
            "log_days_since_trade": log_scale(cap_days("days_since_trade")),
            "log_days_since_first_trade": log_scale(
                cap_days(F.zeroifnull("days_since_first_trade"))
            ),
            "log_days_since_contact": log_scale(cap_days("days_since_contact")),
            "log_days_registered": log_scale(
                cap_days(F.datediff("day", "registration_date"))
            ),
            "log_purchases": log_scale("past_purchases"),
            "log_refund_days": log_scale(
                F.col("past_trades") - F.col("past_purchases")
            ),
            "log_net": log_scale("past_net"),
            "log_basket": log_scale(F.try_divide("past_net", "past_purchases")),
            "log_bulk": F.log(
                F.greatest(
                    F.col(f"net_{HALF_LIVES_DAYS[1]}") / BULK_SPENDING_THRESHOLD,
                    F.lit(1),
                )
            ),
            **{f"log_{name}": log_scale(name) for name in decayed},
        }


def time_decay_weight(date_col: str, as_of: date, half_life_days: float) -> Column:
    """Return a sample weight that is 1 on ``as_of`` and halves with every ``half_life_days`` of age."""
    return F.pow(0.5, F.datediff(F.lit(as_of), date_col) / half_life_days)


def log_scale(value: Column | str) -> Column:
    """Return ``log(1 + value)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def one_hot_encode(
    name: str, levels: Iterable, value: Column | None = None
) -> dict[str, Column]:
    """Return one boolean feature per level of the named column, or of ``value`` if given."""
    value = F.col(name) if value is None else value
    return {f"{name}={level}": value == level for level in levels}
