"""Column expressions shared by all jobs."""

from shopfloor.functions.numeric import above, finite, mean9, round2, round9, stddev9
from shopfloor.functions.timeutil import utc_date

__all__ = ["above", "finite", "mean9", "round2", "round9", "stddev9", "utc_date"]
