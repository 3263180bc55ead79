"""Default business dates and values for job parameters.

They are fixed rather than read from the clock, so rerunning a job on the same tables gives the same
result. Scheduled runs pass their own dates.
"""

from datetime import date, datetime

RUN_DATE = date(2024, 12, 31)

# Midnight after the run date, the reference time for recency and freshness.
AS_OF = datetime(2025, 1, 1)
AS_OF_DAY = AS_OF.date()

# Addresses the shop enters for customers who give no e-mail. They do not identify a person.
PLACEHOLDER_EMAILS = ("sem.email@loja.example",)

# The date range of the rate history to backfill.
BACKFILL_FROM = date(2023, 6, 1)
BACKFILL_TO = date(2024, 3, 31)

# A repeat buyer with no orders since this time is considered inactive.
INACTIVE_SINCE = datetime(2024, 7, 1)

# Purchases from this time on are held out to evaluate the models that predict future outcomes.
HOLDOUT_FROM = datetime(2024, 9, 1)
