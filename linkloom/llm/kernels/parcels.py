"""Pack fixed-width records into one row per destination.

Each document produces hundreds of fingerprints of only a few bytes each. If each had its own row, per-row
overhead would dominate shuffle time and size.
"""

import numpy as np
import pyarrow as pa

from linkloom.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    run_start_mask,
    stable_argsort,
)

MESSAGE_SCHEMA = "destination long, sender long, records binary"


def pack_records(
    records: np.ndarray, destinations: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Group records by destination and serialize each group into a single row."""
    order = stable_argsort(destinations)
    destinations = destinations[order].astype(np.int64)
    group_starts = np.flatnonzero(run_start_mask(destinations))
    payloads = binary_array(records.take(order), np.append(group_starts, len(order)))
    senders = np.full(len(group_starts), sender, np.int64)
    return pa.record_batch(
        {
            "destination": destinations[group_starts],
            "sender": senders,
            "records": payloads,
        }
    )


def unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all messages and return their records along with the sender of each record."""
    data, offsets = flatten_bytes(messages["records"])
    return data.view(dtype), messages["sender"].to_numpy().repeat(
        np.diff(offsets) // dtype.itemsize
    )
