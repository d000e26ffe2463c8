"""RFM scoring expressions and the rules that map scores to marketing segments and customer groups."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.labels import UNKNOWN, case_when, map_code

OLDER_PERIOD_WEIGHT = Decimal("0.5")
NO_PURCHASE_RECENCY_DAYS = 9999

# Marketing segment -> (combined scores, recency scores). The rules are mutually exclusive.
SEGMENT_RULES = {
    "01-Champions": ((4, 5), (4, 5)),
    "02-Treue Kunden": ((4, 5), (2, 3)),
    "03-Nicht zu verlieren": ((5,), (1,)),
    "04-Potenziell loyale Kunden": ((2, 3), (3, 4, 5)),
    "05-Brauchen Aufmerksamkeit": ((3,), (2,)),
    "06-Gefährdete Kunden": ((3, 4), (1,)),
    "08-Reaktivierte Kunden": ((1,), (4, 5)),
    "09-Vielversprechende Kunden": ((1,), (2, 3)),
    "10-Abwandernde Kunden": ((2,), (2,)),
    "11-Schlafende Kunden": ((2,), (1,)),
    "12-Verlorene Kunden": ((1,), (1,)),
}
PROSPECTS = "13-Interessenten"
UNCLASSIFIED = "Nicht klassifiziert"

# Customer group -> (recency, frequency, monetary) score ranges. The first matching rule takes precedence.
GROUP_RULES = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "Loyal Customers": ((3, 5), (3, 5), (3, 5)),
    "Potential Loyalists": ((2, 5), (2, 5), (1, 5)),
    "New Customers": ((3, 5), (1, 2), (1, 5)),
    "At Risk": ((1, 2), (3, 5), (1, 5)),
}
LOST_CUSTOMERS = "Lost Customers"


def weighted_total(older: Column, recent: Column) -> Column:
    """Add half the older period's value to the recent period's, rounding half to even to a whole number."""
    return F.bround(older * F.lit(OLDER_PERIOD_WEIGHT) + recent)


def recency_days(last_purchase: Column, as_of: Column) -> Column:
    """Return the days since the last purchase, or 9999 if there is none."""
    return F.coalesce(F.datediff(as_of, last_purchase), F.lit(NO_PURCHASE_RECENCY_DAYS))


def combined_score(m_score: Column, f_score: Column) -> Column:
    """Average the monetary and frequency scores, rounding half to even."""
    return F.bround((m_score + f_score) / 2).cast("int")


def segment_of_scores(mf_score: Column, r_score: Column) -> Column:
    """Look up the segment for a pair of scores, returning ``Unknown`` if either is null."""
    segment_lookup = {
        f"{mf}/{r}": label
        for label, scores in SEGMENT_RULES.items()
        for mf, r in product(*scores)
    }
    lookup_key = F.concat(mf_score.cast("string"), F.lit("/"), r_score.cast("string"))
    return F.coalesce(
        map_code(F.coalesce(lookup_key, F.lit("")), {**segment_lookup, "": UNKNOWN}),
        F.lit(UNCLASSIFIED),
    )


def customer_segment(mf_score: Column, r_score: Column, lifetime_net: Column) -> Column:
    """Assign the marketing segment. Customers with zero lifetime spend after refunds are prospects."""
    return F.when(lifetime_net == 0, PROSPECTS).otherwise(
        segment_of_scores(mf_score, r_score)
    )


def customer_group(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Assign one of the six customer groups, or ``Unknown`` if any score is null."""
    cases = [
        (
            r_score.between(*r_range)
            & f_score.between(*f_range)
            & m_score.between(*m_range),
            label,
        )
        for label, (r_range, f_range, m_range) in GROUP_RULES.items()
    ]
    return case_when(
        [((r_score + f_score + m_score).isNull(), UNKNOWN), *cases], LOST_CUSTOMERS
    )
