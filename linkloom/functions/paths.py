"""Column expressions for parsing metadata from feed file paths.

Paths end with ``_<file type>_<dataset>_<yyyyMMdd>_<tail>``. The full path, including folders, is split on
underscores, and tokens are indexed from the end. Parsing never raises an error: missing tokens are null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    overlay,
    regexp_extract,
    rtrim,
    substring_index,
    when,
)


def _filename_token(path: Column, index_from_end: int) -> Column:
    # This runs for every row of a table, and searching from the end is several times cheaper than splitting.
    trimmed_path = when(path.endswith("_"), rtrim(path, lit("_"))).otherwise(path)
    has_token = substring_index(trimmed_path, "_", 1 - index_from_end) != trimmed_path
    return when(
        has_token,
        substring_index(substring_index(trimmed_path, "_", -index_from_end), "_", 1),
    )


def file_type(path: Column) -> Column:
    """Extract the delivery type, such as ``Incr`` or ``Full``."""
    return _filename_token(path, 4)


def dataset(path: Column) -> Column:
    """Extract the dataset name (the type of ids in the file), such as ``Cookie`` or ``MobileDevice``."""
    return _filename_token(path, 3)


def dataset_or_blank(path: Column) -> Column:
    """Extract the dataset name for use as a report key, defaulting to an empty string."""
    return coalesce(dataset(path), lit(""))


def file_date(path: Column) -> Column:
    """Parse the date the file covers. Return null unless the token is eight ASCII digits forming a valid date."""
    digits = regexp_extract(_filename_token(path, 2), r"\A(?!0000)[0-9]{8}\z", 0)
    iso_date = overlay(overlay(digits, lit("-"), pos=7, len=0), lit("-"), pos=5, len=0)
    return iso_date.try_cast("date")


def contains_date(path: Column, target_date: date) -> Column:
    """Check whether the date appears anywhere in the path in ``yyyyMMdd`` format."""
    return path.contains(target_date.isoformat().replace("-", ""))


def is_ready_for_ingestion(path: Column, run_date: date) -> Column:
    """Check whether the file can be ingested. Files whose path contains the run date may still be uploading."""
    return ~contains_date(path, run_date)


def top_folder(path: Column) -> Column:
    """Return the part of the path before the first slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"\A([^/]*)/", 1)


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)
