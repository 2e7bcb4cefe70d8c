"""Column expressions for parsing vendor ids and classifying the nodes they refer to."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    split,
    substr,
    substring,
    when,
)

from linkloom.schema import (
    COOKIE_PROVIDER,
    COOKIE_TYPE,
    DETACH,
    DEVICE_PROVIDER,
    DEVICE_TYPE,
    HOUSEHOLD_LENGTH,
    HOUSEHOLD_PREFIX,
    HOUSEHOLD_TYPE,
    ID_SEPARATOR,
    MERGE,
    MISSING_ID,
    NO_HOUSEHOLD,
    OPTED_OUT,
    VENDOR_PROVIDER,
)

COOKIE_DATASET = "Cookie"
PROVIDER_LENGTH = 2


def empty_to_null(value: Column) -> Column:
    """Convert empty strings to null."""
    return when(value != "", value)


def is_person(individual_id: Column) -> Column:
    """Check whether the id identifies an individual: not null, empty or the opt-out marker."""
    return individual_id.isNotNull() & ~individual_id.isin("", OPTED_OUT)


def is_household(value: Column) -> Column:
    """Check whether the value matches the household id format, regardless of its source field."""
    return value.startswith(HOUSEHOLD_PREFIX) & (length(value) == HOUSEHOLD_LENGTH)


def concat_ids(device_id: Column, household_id: Column) -> Column:
    """Concatenate the device and household ids with ``::``, or return only the device id if no household matched.

    When concatenating, a missing id is written as ``null``. This is kept for compatibility: existing stores contain
    the resulting placeholder nodes (``NMnull``, ``MBnull``). :func:`is_device` distinguishes them from real ids.
    """
    filled_ids = [
        coalesce(empty_to_null(value), lit(MISSING_ID))
        for value in (device_id, household_id)
    ]
    return when(household_id == NO_HOUSEHOLD, empty_to_null(device_id)).otherwise(
        concat_ws(ID_SEPARATOR, *filled_ids)
    )


def split_ids(value: Column) -> Column:
    """Split the value on ``::``, keeping empty tokens. Return null for null input."""
    # Skip the split where possible: it compiles a regex on every call, and most values contain a single id.
    return when(~value.contains(ID_SEPARATOR), array(value)).otherwise(
        split(value, ID_SEPARATOR)
    )


def _is_single_id(value: Column) -> Column:
    return (value != "") & ~value.contains(ID_SEPARATOR[0])


def extract_node_ids(device_id: Column, household_id: Column) -> Column:
    """Return all node ids in a feed row, including households and placeholders."""
    # Fast path: most rows have one id per field, so concatenating and splitting them would be a no-op.
    has_single_ids = (
        (household_id != NO_HOUSEHOLD)
        & _is_single_id(device_id)
        & _is_single_id(household_id)
    )
    return when(has_single_ids, array(device_id, household_id)).otherwise(
        split_ids(concat_ids(device_id, household_id))
    )


def is_device(piece: Column) -> Column:
    """Check whether a token from the device field is a real cookie or device id: not empty, missing or a household."""
    return ~piece.isin("", MISSING_ID) & ~is_household(piece)


def dataset_provider(dataset: Column) -> Column:
    """Return the provider code for the cookies or devices in a dataset."""
    return when(dataset == COOKIE_DATASET, COOKIE_PROVIDER).otherwise(DEVICE_PROVIDER)


def qualify_vendor_id(value: Column) -> Column:
    """Prefix an individual or household id with the vendor's provider code. Return null for a missing id."""
    return concat(lit(VENDOR_PROVIDER), empty_to_null(value))


def extract_provider(qualified_id: Column) -> Column:
    """Return the provider prefix of a qualified id."""
    return substring(qualified_id, 1, PROVIDER_LENGTH)


def strip_provider(qualified_id: Column) -> Column:
    """Remove the provider prefix from a qualified id."""
    return substr(qualified_id, lit(PROVIDER_LENGTH + 1))


def individual_class(individual_id: Column) -> Column:
    """Extract the vendor's two-character class prefix from a qualified individual id."""
    return substring(individual_id, PROVIDER_LENGTH + 1, 2)


def is_placeholder(node_id: Column) -> Column:
    """Check whether a qualified node id is a placeholder for a missing device: ``null``, or only zeros and hyphens."""
    return strip_provider(node_id).rlike(rf"\A({MISSING_ID}|[0-]*)\z")


def has_household_prefix(value: Column) -> Column:
    """Check for a leading household prefix or no-household marker, ignoring case. Some real device ids also match."""
    return value.rlike(rf"(?i)\A({HOUSEHOLD_PREFIX}|{NO_HOUSEHOLD})")


def is_invalid_node(node_id: Column) -> Column:
    """Check whether a qualified node id is invalid by format alone: a placeholder or the no-household marker."""
    return is_placeholder(node_id) | strip_provider(node_id).rlike(
        rf"(?i)\A *{NO_HOUSEHOLD} *\z"
    )


def is_malformed_optout(individual_id: Column) -> Column:
    """Check whether a qualified id is a malformed opt-out marker: padded, repeated or with a decimal point."""
    return strip_provider(individual_id).rlike(r"\A *0+(\.0*)? *\z") & (
        strip_provider(individual_id) != OPTED_OUT
    )


def is_cookie(node_id: Column) -> Column:
    """Check whether a qualified node id is a cookie. All other nodes are treated as devices."""
    return node_id.startswith(COOKIE_PROVIDER)


def device_type(node_id: Column) -> Column:
    """Classify a qualified node id as ``COOKIE`` or ``DEVICE``."""
    return when(is_cookie(node_id), COOKIE_TYPE).otherwise(DEVICE_TYPE)


def node_type(node_id: Column) -> Column:
    """Classify a qualified node id as ``HOUSEH``, ``COOKIE`` or ``DEVICE``."""
    return when(node_id.startswith(VENDOR_PROVIDER), HOUSEHOLD_TYPE).otherwise(
        device_type(node_id)
    )


def edge_type(individual_id: Column) -> Column:
    """Return ``detach`` if the individual id is the opt-out marker, and ``merge`` otherwise."""
    return when(individual_id == VENDOR_PROVIDER + OPTED_OUT, DETACH).otherwise(MERGE)


def tag_vertex_id(tag: str, value: Column) -> Column:
    """Prefix an id with a one-letter tag so that identical individual and node ids don't collide."""
    return concat(lit(tag), value)
