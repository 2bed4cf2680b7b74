"""Default dates for the predefined queries.

No result depends on the system clock, so runs for past dates are always reproducible.
"""

from datetime import date, datetime

REPORT_DATE = date(2020, 9, 11)
RUN_TIME = datetime(2020, 9, 11, 17, 0, 0)

# The day the laboratory began testing, used as the start date of gap-filled time series.
FIRST_TESTING_DAY = date(2020, 3, 4)

# Models are trained on specimens received before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2020, 9, 1)
