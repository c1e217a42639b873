"""Default dates for the named queries, fixed so that results are reproducible."""

from datetime import date

REPORT_DATE = date(2022, 10, 7)
AUDIT_DATE = date(2022, 10, 14)
TRAINING_CUTOFF = date(2022, 10, 14)
LOAD_DATE = date(2023, 1, 9)
RETRY_DATE = date(2023, 4, 1)
