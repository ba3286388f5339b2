"""Default query parameters. Dates are fixed rather than read from the system clock so that results are reproducible."""

from datetime import date, datetime

AS_OF = datetime(2026, 4, 1)
SCADA_SINCE = datetime(2026, 1, 1)
CUSTOM_PERIODS = (
    (date(2025, 12, 15), date(2026, 2, 14)),
    (date(2026, 1, 20), date(2026, 3, 10)),
)
SUMMARY_SINCE = date(2025, 1, 1)
AUDIT_YEAR = 2025
FORECAST_FROM = date(2026, 3, 17)
FIRST_SCORED_MONTH = date(2026, 2, 1)
LAST_SCORED_MONTH = date(2026, 3, 1)
