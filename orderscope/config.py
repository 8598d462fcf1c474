"""Code lists, the fiscal calendar and reporting windows shared by the pipelines."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of calendar dates."""

    start: dt.date
    end: dt.date

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return c.between(F.lit(self.start), F.lit(self.end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


# Fiscal quarters are four 91-day blocks counted from the fiscal year start; the
# last one also takes the 53rd week of a long year.
QUARTER_NAMES = ("1QTR", "2QTR", "3QTR", "4QTR")
QUARTER_DAYS = 91

# Default run date of the scheduled jobs: the close of fiscal 2023, i.e. the
# day after its last full reporting day.  Schedulers pass ``as_of`` instead.
RUN_DATE = dt.date(2024, 1, 28)

# Fixed backfill range of the order/clickstream reconciliation.
RECONCILIATION_WINDOW = DateWindow(dt.date(2024, 1, 1), dt.date(2024, 1, 21))

# Promise start dates before this day are not trusted and are treated as absent.
START_PROMISE_VALID_FROM = dt.date(2022, 5, 1)

# Lookback of the incremental refreshes, in days.
REFRESH_LOOKBACK_DAYS = 5

# Shipping channels that count for delivery reporting.
SHIP_CHANNELS = ("VDC", "SFS", "DC", "RDC")
VENDOR_CHANNEL = "VDC"

# Banner (storefront) keys; the catalog snapshot has a column group per banner.
BANNERS = (6, 2, 4, 7)
WEB_BANNERS = (6, 2, 7)

# Carriers whose own pickup scans are trusted for the carrier pickup date.
PICKUP_CARRIERS = ("FDEG", "UPSG", "UPSN", "USPS")
PICKUP_STATUS = "Picked up"

# Carrier code of same-day delivery freight.
SAME_DAY_CARRIER = "SDAY"

# Ship-via codes that get their own label; any other code is "Standard".
SHIP_VIA_LABELS = {"SDD": "Same Day", "BOPIS": "Pickup"}
DEFAULT_SHIP_VIA_LABEL = "Standard"

# PO-box codes reported as address types in their own right.
PO_BOX_CODES = ("GOV", "POB", "TER")

# Clearance type keys.
CLEARANCE_TYPES = (3, 4)

# Line statuses that close a line for open-allocation reporting.
CLOSED_LINE_STATUSES = ("Shipped", "Delivered", "Cancelled", "Returned", "Closed", "Declined")

# Line statuses that still count as open demand when nothing is allocated.
OPEN_LINE_STATUSES = ("Released", "Scheduled", "Backordered", "Created", "Sent To Vendor", "Partially Shipped")

# Fulfilment status codes of an open allocation.
OPEN_FULFILL_STATUSES = ("A", "M")

# Order sources that do not take part in order/clickstream reconciliation.
RECONCILE_EXCLUDED_SOURCES = ("GR", "RESHIP", "CS")

# Report suites: the web suite and the two app suites; the primary app suite
# is the one whose moved visits are excluded from the app segments.
WEB_SUITES = ("shopweb",)
APP_SUITES = ("shopapp", "shopapp2")
PRIMARY_APP_SUITE = "shopapp"

# Clickstream segments that flag an order in the reconciliation.
ORDER_SEGMENTS = ("ecomm", "web_only", "computer_tablet", "mobile", "aos", "app_main", "app_second")
APP_SEGMENTS = ("app_main", "app_second")
MOVED_VISIT_SEGMENT = "moved_visit"

# Markers of staff traffic: an internal flag, or a page on the staff tool host.
STAFF_URL_MARKERS = ("ops.internal.example",)

# Chains with their own acquisition flags; other chains feed company flags only.
ACQUISITION_CHAINS = (4, 5, 9, 11, 13)

# Minutes in a day, and the ship-deadline offsets from midnight.
END_OF_DAY_SECONDS = 86_399
FRIDAY_GRACE_HOURS = 84


def fiscal_year(year: int) -> DateWindow:
    """The full fiscal year that starts in calendar year ``year``: 52 or 53 weeks
    from the Sunday nearest to 1 February."""
    def start(y: int) -> dt.date:
        latest = dt.date(y, 2, 4)
        return latest - dt.timedelta(days=(latest.weekday() + 1) % 7)

    return DateWindow(start(year), start(year + 1) - dt.timedelta(days=1))


def fiscal_start(day: dt.date) -> dt.date:
    """First day of the fiscal year that contains ``day``."""
    start = fiscal_year(day.year).start
    return start if start <= day else fiscal_year(day.year - 1).start


def year_to_yesterday(as_of: dt.date) -> DateWindow:
    """Fiscal year start through the day before the run date."""
    end = as_of - dt.timedelta(days=1)
    return DateWindow(fiscal_start(end), end)


def lookback(as_of: dt.date, days: int = REFRESH_LOOKBACK_DAYS, *, include_today: bool = True,
             clamp_to_fiscal_start: bool = False) -> DateWindow:
    """The recent days a refresh recomputes: run date - days through today or yesterday."""
    end = as_of if include_today else as_of - dt.timedelta(days=1)
    start = as_of - dt.timedelta(days=days)
    if clamp_to_fiscal_start:
        start = max(start, fiscal_start(end))
    return DateWindow(start, end)
