"""Run parameters and the business lists that the cleaning step and the alert rules use."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Distribution center codes (trimmed text) and the names the shop uses for them.
DEFAULT_CENTER_NAMES: dict[str, str] = {
    "-1000": "Transamerican",
    "-1001": "Keystone",
    "-1002": "Turn14",
    "-1003": "Turn14",
    "-1004": "Turn14",
    "-1005": "Meyer",
    "-1006": "Premier",
    "-1007": "Parts Authority",
    "3": "SOSS inFlow",
}

# Lower-cased ship-to country texts that count as the United States.
DEFAULT_DOMESTIC_COUNTRIES: tuple[str, ...] = ("us", "united states", "united states of america")

# Lower-cased fragments of a first address line that mark a post office box.
# They are literal texts: a dot is a dot.
DEFAULT_PO_BOX_MARKERS: tuple[str, ...] = (
    "po box",
    "p.o. box",
    "post office box",
    "pst off box",
    "p.o box",
    "usps box",
)

# Extra grace days of the unshipped rule per ISO weekday (1 = Monday ... 7 = Sunday).
# None means the rule does not run on that day.
DEFAULT_EXTRA_GRACE_DAYS: dict[int, int | None] = {1: 2, 2: 3, 3: 0, 4: 0, 5: 0, 6: None, 7: None}

# Column widths of the legacy saved tables, in characters.
DEFAULT_LIST_WIDTHS: dict[str, int] = {
    "tracking_number_list": 250,
    "delivery_status_list": 100,
    "shipping_carrier_list": 100,
    "external_fulfillment_status_list": 100,
    "dc_list": 250,
}


@dataclass(frozen=True)
class Config:
    """Parameters of one alert run.

    ``as_of`` is the run day: every date window of the rules is measured back from it.
    """

    as_of: dt.date
    lookback_days: int = 30
    shipwarning_days: int = 2
    center_names: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_CENTER_NAMES))
    canceled_status: str = "canceled"
    domestic_countries: tuple[str, ...] = DEFAULT_DOMESTIC_COUNTRIES
    po_box_markers: tuple[str, ...] = DEFAULT_PO_BOX_MARKERS
    failure_marker: str = "fail"
    watched_center_marker: str = "soss"
    watched_center_name: str = "SOSS inFlow"
    extra_grace_days: dict[int, int | None] = field(
        default_factory=lambda: dict(DEFAULT_EXTRA_GRACE_DAYS)
    )
    list_widths: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_LIST_WIDTHS))

    def on(self, as_of: dt.date) -> Config:
        """The same parameters for another run day."""
        return replace(self, as_of=as_of)

    @property
    def lookback_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.lookback_days)

    @property
    def failure_window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.shipwarning_days)

    def unshipped_cutoff(self) -> dt.date | None:
        """Latest first-shipment day that the unshipped rule flags on ``as_of``, or None."""
        extra = self.extra_grace_days.get(self.as_of.isoweekday())
        if extra is None:
            return None
        return self.as_of - dt.timedelta(days=self.shipwarning_days + extra)
