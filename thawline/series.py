"""Constants shared by all jobs: series types, key columns and sentinel values."""

from datetime import timedelta

DAILY_QW = "daily_qw"
INST_QW = "inst_qw"
INST_HW = "inst_hw"
SERIES_TYPES = (DAILY_QW, INST_QW, INST_HW)
DISCHARGE_TYPES = (DAILY_QW, INST_QW)

SERIES_KEY = ["site_no", "series_type"]
READING_KEY = [*SERIES_KEY, "ts"]
SERIES_WINTER_KEY = [*SERIES_KEY, "winter_year"]
EVENT_KEY = ["site_no", "event_date"]
SERIES_EVENT_KEY = [*SERIES_KEY, "event_date"]

# Water-data service codes, and the marker that replaces its no-data sentinel for ice-affected discharge.
DISCHARGE_PARAMETER = "00060"
DAILY_SERVICE = "dv"
NO_DATA_VALUE = -999999
ICE = "Ice"

# A longer gap between two instantaneous readings is treated as an outage, not a sampling interval.
MAX_REGULAR_INTERVAL = timedelta(minutes=120)
DAILY_INTERVAL_MINUTES = 1440.0
DEFAULT_INTERVAL_MINUTES = 15.0
