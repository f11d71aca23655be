"""Input table schemas and the nested structure of a feed entity."""

from collections.abc import Callable, Iterable

SNAPSHOT_SCHEMA = "snapshot_id bigint, feed_id string, fetched_at timestamp_ntz, http_status int, content binary"
MESSAGE_SCHEMA = "msg_offset bigint, payload string, proctime timestamp_ntz"
REPORT_SCHEMA = (
    "msg_offset bigint, entity_pos int, record_id string, train_id string, trip_id string, route_id string, "
    "latitude double, longitude double, bearing double, timestamp bigint, start_time string, "
    "start_date string, proctime timestamp_ntz"
)
POSITION_SCHEMA = (
    "train_id string, latitude double, longitude double, bearing double, timestamp bigint, trip_id string, "
    "start_time string, processing_time timestamp_ntz"
)
# Store arrival metadata with each position so that a replayed batch cannot overwrite newer data.
TRACKED_POSITION_SCHEMA = (
    f"{POSITION_SCHEMA}, proctime timestamp_ntz, msg_offset bigint, entity_pos int"
)

TABLE_SCHEMAS = {
    "feed_snapshots": SNAPSHOT_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "vehicle_reports": REPORT_SCHEMA,
    "stored_positions": POSITION_SCHEMA,
    "static_files": (
        "file_id bigint, feed_id string, released_on date, source_dir string, file_path string, content binary"
    ),
    "agencies": (
        "feed_id string, agency_id string, agency_name string, agency_url string, agency_timezone string, "
        "agency_lang string, agency_phone string, agency_fare_url string"
    ),
    "routes": (
        "route_id string, feed_id string, agency_id string, route_short_name string, route_long_name string, "
        "route_type int, route_color string, route_text_color string"
    ),
    "stops": "stop_id string, feed_id string, stop_name string, stop_lat double, stop_lon double",
    "calendars": (
        "service_id string, feed_id string, monday int, tuesday int, wednesday int, thursday int, friday int, "
        "saturday int, sunday int, start_date date, end_date date"
    ),
    "calendar_dates": "service_id string, feed_id string, date date, exception_type int",
    "trips": (
        "trip_id string, feed_id string, route_id string, service_id string, trip_headsign string, "
        "direction_id int"
    ),
    "stop_times": (
        "trip_id string, feed_id string, stop_sequence int, stop_id string, arrival_time string, "
        "departure_time string"
    ),
}

# Maps each report column to its JSON path in a GTFS-Realtime entity.
ENTITY_PATHS = {
    "record_id": "id",
    "train_id": "vehicle.vehicle.id",
    "trip_id": "vehicle.trip.tripId",
    "route_id": "vehicle.trip.routeId",
    "latitude": "vehicle.position.latitude",
    "longitude": "vehicle.position.longitude",
    "bearing": "vehicle.position.bearing",
    "timestamp": "vehicle.timestamp",
    "start_time": "vehicle.trip.startTime",
    "start_date": "vehicle.trip.startDate",
}
ENTITY_FIELDS = tuple(ENTITY_PATHS)
FLOAT_FIELDS = ("latitude", "longitude", "bearing")

ARRIVAL_ORDER = ("msg_offset", "entity_pos")
RUN_KEY = ("train_id", "trip_id", "start_date")
LINE_KEY = ("feed_id", "line_id")
STOP_KEY = ("feed_id", "stop_id")


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema, like those above, into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


POSITION_COLUMNS = tuple(parse_column_types(POSITION_SCHEMA))


def nest_entity(fields: Iterable[str], build_leaf: Callable, build_struct: Callable):
    """Nest flat report columns into the structure of a GTFS-Realtime entity.

    ``build_leaf`` maps a column name to its value and ``build_struct`` combines a dict of child values,
    so the same traversal can build both schemas and column expressions.
    """
    tree: dict = {}
    for field in fields:
        *parents, leaf_name = ENTITY_PATHS[field].split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf_name] = field

    def build_node(node):
        return (
            build_leaf(node)
            if isinstance(node, str)
            else build_struct({key: build_node(child) for key, child in node.items()})
        )

    return build_node(tree)


def build_entity_schema(
    fields: Iterable[str], get_field_type: Callable[[str], str]
) -> str:
    """Build the DDL struct type for an entity containing only ``fields``."""
    return nest_entity(
        fields,
        get_field_type,
        lambda field_types: f"struct<{', '.join(f'{k}: {v}' for k, v in field_types.items())}>",
    )
