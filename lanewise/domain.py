"""Business constants and thresholds."""

from datetime import date

# Allowed values. The first entry in each tuple is the default for unknown values.
ORDER_STATUSES = ("Delivered", "In Transit", "Pending", "Cancelled", "Returned")
PRIORITY_LEVELS = ("Standard", "High", "Critical")

OPEN_STATUSES = ("Pending", "In Transit")
URGENT_PRIORITIES = ("High", "Critical")
FAST_SERVICE_LEVELS = ("Express", "Premium")

# Cleaning settings: the fallback carrier when no order has one, the z-score threshold for cost
# outliers, the quantile that replaces them, and the lead time imputed for invalid delivery dates.
FALLBACK_CARRIER = "CAR001"
OUTLIER_Z_SCORE = 3.5
OUTLIER_REPLACEMENT_QUANTILE = 0.99
ASSUMED_LEAD_DAYS = 5

HIGH_VALUE_QUANTILE = 0.75

# Default date range of the calendar dimension.
CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2024, 12, 31)

# Delay buckets as (label, inclusive upper bound in days).
DELAY_BUCKETS = (
    ("On Time", 0),
    ("1-3 days late", 3),
    ("4-7 days late", 7),
    ("8-14 days late", 14),
    (">14 days late", None),
)

# Alert levels as (minimum late rate in percent, status, colour).
LATE_RATE_ALERTS = (
    (25, "CRITICAL", "#C0392B"),
    (15, "WARNING", "#E67E22"),
    (0, "NORMAL", "#27AE60"),
)

# Status colours as (minimum on-time rate in percent, colour).
ON_TIME_STATUS_COLORS = ((85, "green"), (75, "orange"), (0, "red"))

# The executive page shows an alert when the late rate exceeds this percentage.
LATE_ALERT_RATE = 20

# Benchmark grades and the three thresholds that separate them for each KPI.
GRADES = ("Excellent", "Good", "Acceptable", "Poor")
GRADE_THRESHOLDS = {
    "on_time_rate": (92, 85, 75),
    "late_rate": (5, 15, 25),
    "lead_time": (5, 10, 15),
    "cost_ratio": (5, 8, 12),
    "delay_when_late": (2, 5, 10),
}
