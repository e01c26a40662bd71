"""Date ranges for training and scoring runs."""

import calendar
from datetime import date, timedelta
from typing import NamedTuple

from hearthbook.errors import ConfigError

DEFAULT_LOOKBACK = timedelta(days=14)


class Period(NamedTuple):
    """An inclusive date range."""

    first_day: date
    last_day: date


def resolve_period(
    start: date | None = None, months: int = 1, today: date | None = None
) -> Period:
    """Return the period from `start` (default: two weeks before today) to `months` calendar months later."""
    if months < 1:
        raise ConfigError(f"a period lasts at least one month, not {months}")
    first_day = start or (today or date.today()) - DEFAULT_LOOKBACK
    return Period(first_day, add_months(first_day, months))


def add_months(day: date, months: int) -> date:
    """Add `months` calendar months to a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))
