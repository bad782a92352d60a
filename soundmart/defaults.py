"""Default reporting dates for queries. Jobs never read the system clock."""

from datetime import date

AS_OF = date(2024, 3, 1)
REPORT_YEAR = 2023
REPORT_START = date(REPORT_YEAR, 1, 1)
REPORT_END = date(REPORT_YEAR, 12, 31)
