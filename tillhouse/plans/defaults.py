"""Default reporting dates for jobs. No result depends on the system clock, so runs are reproducible."""

from datetime import UTC, date, datetime

BUSINESS_DAY = date(2026, 9, 10)
AS_OF = datetime(2026, 9, 11, tzinfo=UTC)
LEDGER_START = date(2025, 1, 1)
HOLDOUT_START = date(2026, 9, 8)
