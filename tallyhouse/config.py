"""Business rules of the retail pipeline, in one place.

The defaults are the rules the marts are defined by; callers can pass a
modified ``Rules`` to any operator that applies them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Product family by SKU number (``SKU0001`` is 1): inclusive number ranges.
FAMILY_RANGES: tuple[tuple[int, int, str], ...] = (
    (1, 2, "Charger"),
    (3, 4, "Mouse"),
    (5, 6, "Earbuds"),
    (7, 8, "Speaker"),
    (9, 10, "Power Bank"),
    (11, 13, "Smartwatch"),
    (14, 15, "Fitness Band"),
    (16, 17, "Headphones"),
    (18, 19, "USB Hub"),
    (20, 20, "Desk Lamp"),
)

# Raw channel text (lower-cased, trailing spaces removed) to its label.
CHANNEL_LABELS: dict[str, str] = {"online": "Online", "instore": "In-Store"}

# Raw payment text (lower-cased, trailing spaces removed) to its label.
PAYMENT_LABELS: dict[str, str] = {
    "cash": "Cash",
    "card": "Card",
    "cod": "COD",
    "bt": "Bank Transfer",
}

# Reasons for flagged sales, in the order the first matching one is chosen.
REASON_INSTORE_CHARGE = "In-store order has non-zero delivery charge"
REASON_ONLINE_CHARGE = "Online order has unexpected delivery charge"
REASON_COD_INSTORE = "COD payment used for in-store transaction"


@dataclass(frozen=True)
class Rules:
    """Constants the cleaning, enrichment and quality steps apply."""

    family_ranges: tuple[tuple[int, int, str], ...] = FAMILY_RANGES
    unknown_family: str = "Unknown"
    # Prices below the first bound are Budget, below the second Mid-Range.
    tier_bounds: tuple[int, int] = (3000, 8000)
    tier_labels: tuple[str, str, str] = ("Budget", "Mid-Range", "Premium")
    channel_labels: dict[str, str] = field(default_factory=lambda: dict(CHANNEL_LABELS))
    unknown_channel: str = "Unknown"
    payment_labels: dict[str, str] = field(default_factory=lambda: dict(PAYMENT_LABELS))
    other_payment: str = "Other"
    unknown_city: str = "Unknown"
    online_fee: int = 500
    instore_fee: int = 0
    # Accepted date layouts of landed sales, tried in this order.
    date_formats: tuple[tuple[str, str], ...] = (
        (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
        (r"^\d{8}$", "yyyyMMdd"),
        (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    )


DEFAULT_RULES = Rules()
