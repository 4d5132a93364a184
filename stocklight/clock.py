"""The logical run date for jobs and the defaults derived from it.

To run a backfill or process an older extract, a scheduler sets the date through an environment variable.
"""

import os
from datetime import UTC, date, datetime, time, timedelta

TODAY_ENV_VAR = "STOCKLIGHT_TODAY"
LAST_RUN_ENV_VAR = "STOCKLIGHT_LAST_RUN"


def today() -> date:
    """Return the ISO date in STOCKLIGHT_TODAY, defaulting to the current UTC date."""
    override = os.environ.get(TODAY_ENV_VAR)
    return date.fromisoformat(override) if override else datetime.now(UTC).date()


def last_run() -> datetime:
    """Return the ISO timestamp in STOCKLIGHT_LAST_RUN, defaulting to the start of yesterday to cover a daily run."""
    override = os.environ.get(LAST_RUN_ENV_VAR)
    return (
        datetime.fromisoformat(override)
        if override
        else datetime.combine(today() - timedelta(days=1), time.min)
    )


def months_ago(months: int) -> date:
    """Return the first day of the month ``months`` months before the run date."""
    year, month = divmod(12 * today().year + today().month - 1 - months, 12)
    return date(year, month + 1, 1)
