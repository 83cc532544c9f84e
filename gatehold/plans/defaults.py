"""Default airports and dates for the single-airport analyses."""

import datetime as dt

DENVER = 11292
CHICAGO = 13930

REPORT_YEAR = 2018
REPORT_DATE = dt.date(2018, 11, 20)

FORECAST_YEAR = 2019
FORECAST_DAY = "03-10"
FORECAST_TIME = 1200
