"""Compressed serialization of arrays and tables, for passing them between a job's tasks as single binary values."""

import pickle
from typing import Any

import pyarrow as pa

_SIZE_BYTES = 8


def to_parcel(contents: Any) -> bytes:
    """Pickle and compress ``contents``, prefixing the result with its uncompressed size."""
    pickled = pickle.dumps(contents, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(_SIZE_BYTES) + pa.compress(
        pickled, "zstd", asbytes=True
    )


def from_parcel(parcel: bytes) -> Any:
    """Decompress and unpickle a value serialized by ``to_parcel``."""
    uncompressed_size = int.from_bytes(parcel[:_SIZE_BYTES])
    return pickle.loads(
        pa.decompress(memoryview(parcel)[_SIZE_BYTES:], uncompressed_size, "zstd")
    )
