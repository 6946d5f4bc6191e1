"""Input schemas, readers and the stores that publish relations."""

from fleetpulse.sources.readers import (
    load_holiday_calendar,
    read_holiday_csv,
    read_holidays,
    read_trip_updates,
    read_trips,
)
from fleetpulse.sources.schemas import CALENDAR_SCHEMA, CLEAN_TRIP_SCHEMA, TRIP_SCHEMA
from fleetpulse.sources.store import TableStore, publish_table, publish_view
from fleetpulse.sources.workspace import shared_root

__all__ = [
    "CALENDAR_SCHEMA",
    "CLEAN_TRIP_SCHEMA",
    "TRIP_SCHEMA",
    "TableStore",
    "load_holiday_calendar",
    "publish_table",
    "publish_view",
    "read_holiday_csv",
    "read_holidays",
    "read_trip_updates",
    "read_trips",
    "shared_root",
]
