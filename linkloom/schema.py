"""Schemas and constants for the feed, the edge store and the audit trail.

An *edge* goes from an individual (side X) to a cookie or device (side Y, the *node*) and carries the
date of its source file. A *link* is an (individual, node) pair, regardless of date.
"""

from enum import IntEnum

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinel values and ID formats in the vendor's files.
OPTED_OUT = "0"
NO_HOUSEHOLD = "UNMATCHED"
ID_SEPARATOR = "::"
MISSING_ID = "null"
HOUSEHOLD_PREFIX = "hY"
HOUSEHOLD_LENGTH = 49

# Codes expected by downstream consumers of the edge store. A provider's code also prefixes its IDs.
VENDOR_PROVIDER = "LV"
COOKIE_PROVIDER = "NM"
DEVICE_PROVIDER = "MB"
INDIVIDUAL_TYPE = "INDL"
HOUSEHOLD_TYPE = "HOUSEH"
COOKIE_TYPE = "COOKIE"
DEVICE_TYPE = "DEVICE"
LINK_PROVIDER_TYPE = "DT"
MERGE = "merge"
DETACH = "detach"

# A node linked to more individuals than this is treated as non-identifying (a public terminal or a placeholder).
MAX_PRIVATE_HOLDERS = 10

INDIVIDUAL = "node_x_id_val"
NODE = "node_y_id_val"
NODE_TYPE = "node_y_id_type"
EDGE_DATE = "edge_date"
EDGE_TYPE = "edge_type"
LINK_KEY = [INDIVIDUAL, NODE]
EDGE_KEY = [INDIVIDUAL, NODE, EDGE_DATE, EDGE_TYPE]
PARTITION_COLUMNS = [EDGE_DATE, EDGE_TYPE]
ID_FIELDS = ["device_id", "individual_id", "household_id"]


class Process(IntEnum):
    """The type of run recorded in the audit trail."""

    FULL_REFRESH = 1
    INCREMENTAL = 2
    FULL_GRAPH_LOAD = 3
    INCREMENTAL_GRAPH_LOAD = 4


class Status(IntEnum):
    """The state of an audit entry."""

    IN_PROGRESS = 1
    SUCCESS = 2
    FAILURE = 3


class LogType(IntEnum):
    """The severity of a message on an audit entry."""

    INFORMATION = 1
    WARNING = 2
    ERROR = 3


TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given nullable columns appended."""
    return StructType([*base, *layout(**columns)])


FEED_FILE_SCHEMA = layout(device_id=TEXT, individual_id=TEXT, household_id=TEXT)
FEED_ROWS_SCHEMA = layout(
    file_path=TEXT, device_id=TEXT, individual_id=TEXT, household_id=TEXT
)
INVALID_ROWS_SCHEMA = extend_schema(FEED_ROWS_SCHEMA, reason=TEXT)
RAW_LINES_SCHEMA = layout(file_path=TEXT, line_no=LONG, line_text=TEXT)
STAGED_FILES_SCHEMA = layout(file_path=TEXT, size_bytes=LONG, modified_at=TIME)
EDGES_SCHEMA = layout(
    node_x_provider=TEXT,
    node_x_id_val=TEXT,
    node_x_id_type=TEXT,
    link_provider=TEXT,
    link_provider_type=TEXT,
    link_provider_custom_val=TEXT,
    node_y_provider=TEXT,
    node_y_id_val=TEXT,
    node_y_id_type=TEXT,
    edge_date=DATE,
    edge_type=TEXT,
)
PROCESS_LOG_SCHEMA = layout(
    process_log_id=LONG,
    source_location=TEXT,
    destination_location=TEXT,
    source_record_count=INT,
    destination_record_count=INT,
    effective_date_utc=TIME,
    start_time_utc=TIME,
    end_time_utc=TIME,
    process_id=INT,
    process_status_id=INT,
    parent_process_log_id=LONG,
    process_instance_id=LONG,
)
PROCESS_DETAIL_LOG_SCHEMA = layout(
    process_detail_log_id=LONG, process_log_id=LONG, log_type=INT, log_description=TEXT
)
STATUS_UPDATES_SCHEMA = layout(
    process_log_id=LONG, process_status_id=INT, end_time_utc=TIME, error_message=TEXT
)
