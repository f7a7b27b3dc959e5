"""Default date parameters for the predefined queries."""

from datetime import datetime

from holdlake.functions.days import DayRange

RUN_DAY = 20190501
RUN_TIME = datetime(2019, 5, 1, 3, 0, 0)
REPORT_PERIOD = DayRange.years(2018)
CURRENT_PERIOD = DayRange(20190101, 20190430)
FIRST_YEAR = 2014
LAST_YEAR = 2018
LAST_PURGE_MILESTONE = 20140701
NEXT_PURGE_MILESTONE = 20160101
FIRST_TEST_BATCH = 20180101
FORECAST_ORIGIN = 20190331
