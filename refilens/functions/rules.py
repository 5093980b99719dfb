"""Business rules: eligibility thresholds, tier labels, band edges and flag words.

Every threshold and label used by the library lives in one frozen object, so a
team can tune the campaign (for example a stricter LTV cap) without touching
query code. The defaults are the production campaign's values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Marketing tiers in dial priority order, and the strict lower spread bound of each.
IMMEDIATE_ACTION = "Immediate Action"
HOT_LEAD = "Hot Lead"
WATCHLIST = "Watchlist"
INELIGIBLE = "Ineligible"
TIER_ORDER = (IMMEDIATE_ACTION, HOT_LEAD, WATCHLIST, INELIGIBLE)

# Flag texts that count as "true" after trimming and lower-casing; anything else is false.
TRUE_FLAG_WORDS = ("true", "1", "yes", "y")

# The four engagement channels, in source column order.
FLAG_COLUMNS = (
    "paperless_billing",
    "email_open_last_30d",
    "mobile_app_login_last_30d",
    "sms_opt_in",
)


@dataclass(frozen=True)
class Band:
    """A right-closed band: values in (previous upper, upper] get ``label``."""

    upper: float
    label: str


@dataclass(frozen=True)
class Rules:
    """Thresholds and labels of the refinance campaign.

    Rates, spreads and LTV are in percentage points (4.5 means 4.5%).
    Comparisons are made on raw doubles; nothing is rounded first.
    """

    max_ltv: float = 80.0
    min_spread: float = 1.0
    # (strict lower bound of the spread, tier label), highest first; below all -> Ineligible.
    tiers: tuple[tuple[float, str], ...] = (
        (1.25, IMMEDIATE_ACTION),
        (0.75, HOT_LEAD),
        (0.50, WATCHLIST),
    )
    fallback_tier: str = INELIGIBLE
    # Right-closed LTV bands (lower edge 0) and spread bands (lower edge 0), as charted.
    ltv_bands: tuple[Band, ...] = (
        Band(60.0, "0-60%"),
        Band(70.0, "60-70%"),
        Band(80.0, "70-80%"),
        Band(100.0, ">80%"),
    )
    spread_bands: tuple[Band, ...] = (
        Band(0.5, "0-0.5%"),
        Band(1.0, "0.5-1.0%"),
        Band(1.5, "1.0-1.5%"),
        Band(10.0, ">1.5%"),
    )
    # Open-ended risk labels over the same edges (the last label takes everything above).
    ltv_risk_labels: tuple[str, ...] = (
        "Low Risk (0-60%)",
        "Medium Risk (60-70%)",
        "High Risk (70-80%)",
        "Ineligible (>80%)",
    )
    spread_strength_labels: tuple[str, ...] = ("Minimal", "Moderate", "Strong", "Excellent")
    true_words: tuple[str, ...] = TRUE_FLAG_WORDS
    # Engagement scores at or above ``high_engagement`` are high; at or below ``low_engagement`` low.
    high_engagement: int = 3
    low_engagement: int = 1
    # Marker size of the rate chart: savings / divisor, clamped to [min, max].
    size_divisor: float = 30.0
    size_min: float = 4.0
    size_max: float = 20.0

    @property
    def tier_labels(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.tiers) + (self.fallback_tier,)

    def priority(self, label: str) -> int:
        return self.tier_labels.index(label) + 1


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class TierRoute:
    """How the outreach platform handles one tier."""

    segment: str
    queue: str
    email_template: str
    dial_priority: int


# Outreach routing per tier: queue, email template and dial priority.
DEFAULT_ROUTES = (
    TierRoute(IMMEDIATE_ACTION, "priority", "A", 1),
    TierRoute(HOT_LEAD, "standard", "B", 2),
    TierRoute(WATCHLIST, "nurture", "C", 3),
)


@dataclass(frozen=True)
class RevenueAssumption:
    segment: str
    conversion_rate: float
    revenue_per_conversion: float


# Planning assumptions per tier: share of the audience that converts and revenue per conversion.
DEFAULT_REVENUE_ASSUMPTIONS = (
    RevenueAssumption(IMMEDIATE_ACTION, 0.70, 45000.0),
    RevenueAssumption(HOT_LEAD, 0.45, 25000.0),
    RevenueAssumption(WATCHLIST, 0.25, 10000.0),
)

CAMPAIGN_NAME = "Refinance_2026"


@dataclass(frozen=True)
class DashboardFilter:
    """One filter set of the web dashboard.

    ``tiers`` None means every tier; an empty tuple selects nothing. Ranges are
    inclusive and may be given in either order; None leaves a range open. A flag
    value of None ignores that channel.
    """

    tiers: tuple[str, ...] | None = None
    ltv_range: tuple[float, float] | None = None
    spread_range: tuple[float, float] | None = None
    flags: dict[str, bool | None] = field(default_factory=dict)


# The page's slider defaults: LTV 0-100 and spread 0-3.
PAGE_DEFAULT_FILTER = DashboardFilter(ltv_range=(0.0, 100.0), spread_range=(0.0, 3.0))
