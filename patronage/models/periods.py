"""Unfolding packed customers into one value per period, a few customers at a time, inside a task.

A packed customer has their country's ``days``, on which the periods begin, and lists of dated entries. All days are
numbered from 1970.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.advertising.contacts import RESPONSE_WINDOW_DAYS
from patronage.models.history import (
    BULK_SPENDING_THRESHOLD,
    HALF_LIVES_DAYS,
    MAX_RECENCY_DAYS,
)

CELLS_PER_BLOCK = 32_000
MONTHS = range(2, 13)
# Inputs beyond ``CustomerHistory.behaviour``. Expected sales are proportional to past ones, not to their logarithm.
EXTRA_FEATURES = (
    *(f"month={month}" for month in MONTHS),
    "registered",
    "registering",
    *(f"net_{half_life}" for half_life in HALF_LIVES_DAYS),
)
TARGET_COLUMNS = ("usual_contacts", "usual_sales")


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[PeriodBlock]:
    """Every customer, in blocks that keep to one country."""
    for batch in batches:
        for country in batch["country_code"].unique():
            customers = batch.filter(pc.equal(batch["country_code"], country))
            days = customers["days"][0].values.to_numpy()
            size = max(CELLS_PER_BLOCK // len(days), 1)
            for start in range(0, len(customers), size):
                yield PeriodBlock(customers.slice(start, size), days)


class PeriodBlock:
    """Customers with the same periods. Each measure is an array with a row per period and a column per customer."""

    def __init__(self, customers: pa.RecordBatch, days: np.ndarray) -> None:
        self.customers = customers
        self.days = days

    @cached_property
    def sent(self) -> np.ndarray:
        """The contacts in the period."""
        owner, day, sent = self._entries("sent", "day", "sent")
        return self._sums(np.searchsorted(self.days, day), owner, sent)

    @cached_property
    def later_net(self) -> np.ndarray:
        """The sales of the ``days_ahead`` days after the period's first."""
        owner, day, cents = self._entries("activity", "day", "cents")
        first, beyond = np.searchsorted(
            self.days, [day - self.customers["days_ahead"][0].as_py(), day]
        )
        return (
            self._sums(first, owner, cents) - self._sums(beyond, owner, cents)
        ).cumsum(axis=0) / 100

    def measures(self) -> dict[str, np.ndarray]:
        """``CustomerHistory.behaviour`` on the period's first day, the ``FURTHER_INPUTS`` and the ``OUTCOMES``."""
        owner, day, traded, purchases, cents, contacts = self._entries(
            "activity", "day", "traded", "purchases", "cents", "contacts"
        )
        today = self.days[:, None]
        known_from = np.searchsorted(self.days, day, "right")

        def greatest(values: np.ndarray, where: np.ndarray) -> np.ndarray:
            return self._greatest_so_far(known_from[where], owner[where], values[where])

        last_trade = greatest(day, traded)
        since_trade = np.minimum(today - last_trade, MAX_RECENCY_DAYS)
        registered = today - self.customers["registration_day"].to_numpy(
            zero_copy_only=False
        )
        trades, bought, spent = (
            self._sums(known_from, owner, v).cumsum(axis=0)
            for v in (traded, purchases, cents)
        )
        faded = self._faded(
            known_from,
            owner,
            day,
            {"purchases": purchases, "net": cents / 100, "contacts": contacts},
        )
        month = (
            today.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12 + 1
        )
        return {
            "never_traded": np.isinf(last_trade),
            "years_since_trade": since_trade / 365,
            "log_days_since_trade": _log_scale(since_trade),
            "log_days_since_first_trade": _log_days(today + greatest(-day, traded)),
            "log_days_since_contact": _log_days(today - greatest(day, contacts > 0)),
            "log_days_registered": _log_days(registered),
            "log_purchases": _log_scale(bought),
            "log_refund_days": _log_scale(trades - bought),
            "log_net": _log_scale(spent / 100),
            "log_basket": _log_scale(
                (bought > 0) * spent / (100 * np.maximum(bought, 1))
            ),
            "log_bulk": np.log(
                np.maximum(
                    faded[f"net_{HALF_LIVES_DAYS[1]}"] / BULK_SPENDING_THRESHOLD, 1
                )
            ),
            **{f"log_{name}": _log_scale(values) for name, values in faded.items()},
            **{f"month={number}": month == number for number in MONTHS},
            "registered": ~(registered <= 0),
            "registering": (registered <= 0)
            & (registered >= -2 * RESPONSE_WINDOW_DAYS),
            **faded,
            **dict(zip(TARGET_COLUMNS, (self.sent, self.later_net))),
        }

    def deviations(self, names: Sequence[str]) -> np.ndarray:
        """One flat row per named measure: its values less each customer's own mean."""
        measures = self.measures()
        values = np.empty((len(names), len(self.days), len(self.customers)))
        for name, row in zip(names, values):
            # Starting from the first period leaves a measure that never changes at exactly 0.
            np.subtract(measures[name], measures[name][0], out=row, dtype=float)
            row -= row.mean(axis=0)
        return values.reshape(len(names), -1)

    def groups(self) -> tuple[pa.Array, np.ndarray]:
        """The different labels, and the place among them of the last one that dates from before the period."""
        owner, day = self._entries("labels", "day")
        labels = (
            self.customers["labels"]
            .flatten()
            .field("label")
            .dictionary_encode(null_encoding="encode")
        )
        latest = self._greatest_so_far(
            np.searchsorted(self.days, day, "right"), owner, np.arange(len(day))
        )
        return labels.dictionary, labels.indices.to_numpy()[latest.astype(int)]

    def _entries(self, column: str, *fields: str) -> list[np.ndarray]:
        """For every entry of the lists in a column: whose it is, and its fields."""
        lists = self.customers[column]
        owner = np.repeat(
            np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
        )
        entries = lists.flatten()
        return [
            owner,
            *(entries.field(name).to_numpy(zero_copy_only=False) for name in fields),
        ]

    def _sums(
        self, period: np.ndarray, owner: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        width = len(self.customers)
        return np.bincount(
            period * width + owner, values, (len(self.days) + 1) * width
        ).reshape(-1, width)[:-1]

    def _greatest_so_far(
        self, period: np.ndarray, owner: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        cells = np.full((len(self.days) + 1, len(self.customers)), -np.inf)
        np.maximum.at(cells, (period, owner), values.astype(float))
        return np.maximum.accumulate(cells[:-1], axis=0)

    def _faded(
        self,
        period: np.ndarray,
        owner: np.ndarray,
        day: np.ndarray,
        amounts: dict[str, np.ndarray],
    ) -> dict[str, np.ndarray]:
        """Running totals of the amounts that fade with age, one per half-life."""
        age = np.maximum(self.days.take(period, mode="clip") - day, 0)
        kinds = [(name, half_life) for name in amounts for half_life in HALF_LIVES_DAYS]
        totals = np.stack(
            [
                self._sums(period, owner, amounts[name] * np.exp2(-age / half))
                for name, half in kinds
            ],
            1,
        )
        totals = totals.astype(float, copy=False)
        lasting = np.exp2(
            -np.diff(self.days)[:, None, None] / np.array([[half] for _, half in kinds])
        )
        for before, now, share in zip(totals, totals[1:], lasting):
            now += before * share
        return {
            f"{name}_{half}": totals[:, place]
            for place, (name, half) in enumerate(kinds)
        }


def _log_scale(values: np.ndarray) -> np.ndarray:
    return np.log1p(np.maximum(values, 0))


def _log_days(days: np.ndarray) -> np.ndarray:
    """An unknown time counts as long ago."""
    return _log_scale(np.fmin(days, MAX_RECENCY_DAYS))
