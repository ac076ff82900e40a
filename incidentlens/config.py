"""Level lists, parameter defaults and the dashboard's filter parameters.

Every ordered category the dashboard shows lives here, so queries and tests
agree on spelling and order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# English weekday names in calendar order, Sunday first, as reports spell them.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Three-letter English month names, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Severity categories (UCR parts), most serious first.
UCR_LEVELS = ["Part One", "Part Two", "Part Three", "Other"]

# Crime classes of the offense-group lookup.
CRIME_CLASSES = [
    "Crimes Against Person",
    "Crimes Against Property",
    "Crimes Against Society",
    "Not a crime",
    "Others",
]

# Plain-text shooting flag values.
SHOOTING = "Shooting"
NO_SHOOTING = "No Shooting"

# Incident number of the feed's test row.
TEST_INCIDENT = "TESTTEST2"

# Time units the counts-by-time chart can group on.
TIME_MODES = ["YEAR", "MONTH", "DAY_OF_WEEK", "TIME_HOUR"]

DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_TOP_K = 5
TOP_K_RANGE = (3, 15)
ROLLING_ROWS = 14


@dataclass(frozen=True)
class Filters:
    """Parameters of the dashboard view.

    ``None`` means unrestricted; an empty tuple selects nothing. A ``None``
    inside a tuple matches null values. ``end=None`` leaves the date range
    open at the top, so results do not depend on today's date.
    """

    ucr: tuple | None = ("Part One",)
    neighbourhoods: tuple | None = None
    start: dt.date | None = DEFAULT_START
    end: dt.date | None = None
    offenses: tuple | None = field(default=None)

    def with_offenses(self, groups) -> "Filters":
        return Filters(self.ucr, self.neighbourhoods, self.start, self.end, tuple(groups))
