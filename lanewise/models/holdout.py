"""Default cutoff dates between the models' training and holdout periods."""

from datetime import date

MID_YEAR = date(2024, 7, 1)
PEAK_SEASON = date(2024, 10, 1)
