"""Model profiles: which features a model uses, how they are labelled and shown.

Two profiles exist. The lifetime profile describes a customer's whole purchase
history (recency and four order rates); the weekly profile describes the
trailing 12 weeks (four sums). A profile fixes the feature order (the
manifest), the churn rule used to label training rows and the display labels
used in reports.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Reference time used by the jobs when none is given.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)

# Feature manifests, in model order.
LIFETIME_FEATURES = (
    "days_since_last_order",
    "avg_order_count_weekly",
    "avg_order_count_monthly",
    "avg_order_total_weekly",
    "avg_order_total_monthly",
)
WEEKLY_FEATURES = (
    "last12weeks_order_count",
    "last12weeks_order_total",
    "last12weeks_discount_total",
    "last12weeks_loyalty_earned",
)

# Display labels of the nine features, as shown in reports and prompts.
DISPLAY_NAMES = {
    "days_since_last_order": "Days Since Last Order",
    "avg_order_count_weekly": "Average Weekly Order Count",
    "avg_order_count_monthly": "Average Monthly Order Count",
    "avg_order_total_weekly": "Average Weekly Order Total",
    "avg_order_total_monthly": "Average Monthly Order Total",
    "last12weeks_order_count": "Last 12 Weeks Order Count",
    "last12weeks_order_total": "Last 12 Weeks Order Total",
    "last12weeks_discount_total": "Last 12 Weeks Discount Total",
    "last12weeks_loyalty_earned": "Last 12 Weeks Loyalty Earned",
}


@dataclass(frozen=True)
class LifetimeRule:
    """Churned when recency exceeds `recency_limit` days or the weekly order
    rate is below `rate_limit`; both comparisons are strict."""

    recency_limit: float = 90
    rate_limit: float = 0.1


@dataclass(frozen=True)
class WeeklyRule:
    """Churned when the trailing 12 weeks hold fewer than `order_limit` orders
    or less than `spend_limit` spent; both comparisons are strict."""

    order_limit: float = 2
    spend_limit: float = 50


@dataclass(frozen=True)
class Profile:
    name: str
    features: tuple
    rule: object = field(default=None)

    def display_name(self, feature: str) -> str:
        return DISPLAY_NAMES.get(feature, feature)


LIFETIME = Profile("lifetime", LIFETIME_FEATURES, LifetimeRule())
WEEKLY = Profile("weekly", WEEKLY_FEATURES, WeeklyRule())
PROFILES = {"lifetime": LIFETIME, "weekly": WEEKLY}
