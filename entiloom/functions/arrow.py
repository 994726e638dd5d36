"""Moving Arrow columns into Python inside a task."""

import pyarrow as pa


def values_of(column: pa.Array) -> list:
    """The column as a list, by way of NumPy where that is lossless: that is much faster."""
    is_text = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    is_plain = pa.types.is_integer(column.type) or pa.types.is_boolean(column.type)
    if is_text or (is_plain and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
