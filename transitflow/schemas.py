"""Declared schemas of the raw feed archives and the catalog tables.

Archives are read with these schemas rather than inferred ones, so that a
partition holding an extra column or a file missing one still lines up.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Columns shared by the three feed archives; date and base64url come from the
# folder names of a partitioned archive (or from the columns of a flat table).
_FEED_PREFIX = "date date, base64url string, feed_url string, feed_timestamp bigint, entity_id string"

VEHICLE_POSITIONS_DDL = (
    _FEED_PREFIX + ", trip_id string, route_id string, direction_id int, start_time string, start_date string,"
    " schedule_relationship int, vehicle_id string, vehicle_label string, license_plate string,"
    " latitude float, longitude float, bearing float, odometer double, speed float,"
    " current_stop_sequence int, stop_id string, current_status int, timestamp bigint,"
    " congestion_level int, occupancy_status int, occupancy_percentage int"
)

TRIP_UPDATES_DDL = (
    _FEED_PREFIX + ", trip_id string, route_id string, direction_id int, start_time string, start_date string,"
    " schedule_relationship int, vehicle_id string, vehicle_label string, trip_timestamp bigint,"
    " trip_delay int, stop_sequence int, stop_id string, arrival_delay int, arrival_time bigint,"
    " arrival_uncertainty int, departure_delay int, departure_time bigint, departure_uncertainty int,"
    " stop_schedule_relationship int"
)

SERVICE_ALERTS_DDL = (
    _FEED_PREFIX + ", cause int, effect int, severity_level int, active_period_start bigint,"
    " active_period_end bigint, header_text string, description_text string, url string,"
    " agency_id string, route_id string, route_type int, stop_id string, trip_id string,"
    " trip_route_id string, trip_direction_id int"
)

FEED_INVENTORY_DDL = (
    "list_position bigint, url string, base64url string, agency_id string, agency_name string,"
    " system_id string, system_name string, feed_type string, date_min string, date_max string,"
    " total_records bigint, total_bytes bigint"
)

FEED_REQUESTS_DDL = "request_id bigint, agency_id string, system_id string, start_date string, end_date string"

ARCHIVE_FILES_DDL = "path string, length bigint, modification_time timestamp"

FEED_TYPES = ("vehicle_positions", "trip_updates", "service_alerts")

_DDL = {
    "vehicle_positions": VEHICLE_POSITIONS_DDL,
    "trip_updates": TRIP_UPDATES_DDL,
    "service_alerts": SERVICE_ALERTS_DDL,
    "feed_inventory": FEED_INVENTORY_DDL,
    "feed_requests": FEED_REQUESTS_DDL,
    "archive_files": ARCHIVE_FILES_DDL,
}


def ddl_of(table: str) -> str:
    """The declared schema of one of the package's input tables, as DDL."""
    return _DDL[table]


def schema_of(table: str) -> StructType:
    """The declared StructType (needs an active session to parse the DDL)."""
    return StructType.fromDDL(_DDL[table])


def struct_ddl(table: str, drop: tuple[str, ...] = ()) -> str:
    """The table's columns as one ``struct<name:type,...>`` type string."""
    fields = [part.strip().split(" ", 1) for part in _DDL[table].split(",")]
    return "struct<" + ",".join(f"{name}:{typ}" for name, typ in fields if name not in drop) + ">"


def column_names(table: str) -> list[str]:
    """Column names of a declared table, in order."""
    return [part.strip().split(" ")[0] for part in _DDL[table].split(",")]
