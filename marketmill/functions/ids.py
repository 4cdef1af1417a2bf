"""Pack hex IDs into binary at half the size to reduce shuffle volume.

IDs dominate row size, and the shuffle codec cannot compress hex strings. Other strings are also
encoded, with no size reduction, so packed IDs are equal if and only if the original strings are.
Packing does not preserve sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.fact import CUSTOMER_UNIQUE_ID

ID_COLUMNS = (
    "order_id",
    "customer_id",
    CUSTOMER_UNIQUE_ID,
    "product_id",
    "seller_id",
    "review_id",
)
_PACKED_BYTES = 16
_HEX_ID_PATTERN = rf"\A[0-9a-f]{{{2 * _PACKED_BYTES}}}\z"
# Prefix for all other strings, making them too long to be mistaken for a packed hex ID.
_PADDING = bytes(_PACKED_BYTES + 1)


def pack_ids(rows: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Encode `columns` as binary, skipping any that are missing or not strings."""
    return _convert_columns(rows, columns, "string", _pack_id)


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Decode all packed ID columns back to strings."""
    return _convert_columns(rows, ID_COLUMNS, "binary", _unpack_id)


def sort_by_unpacked_id(
    rows: DataFrame, first: Column | str, tie_break: str
) -> DataFrame:
    """Sort by `first`, breaking ties on an ID's string value. IDs are unpacked after the sort."""
    is_packed = dict(rows.dtypes)[tie_break] == "binary"
    return unpack_ids(
        rows.orderBy(first, _unpack_id(F.col(tie_break)) if is_packed else tie_break)
    )


def _convert_columns(
    rows: DataFrame,
    columns: Sequence[str],
    source_type: str,
    convert: Callable[[Column], Column],
) -> DataFrame:
    to_convert = [
        name for name, dtype in rows.dtypes if name in columns and dtype == source_type
    ]
    return rows.withColumns({name: convert(F.col(name)) for name in to_convert})


def _pack_id(text: Column) -> Column:
    padded = F.concat(F.lit(_PADDING), text.cast("binary"))
    return F.when(text.rlike(_HEX_ID_PATTERN), F.unhex(text)).otherwise(padded)


def _unpack_id(packed: Column) -> Column:
    unpadded = F.substr(packed, F.lit(len(_PADDING) + 1)).cast("string")
    return F.when(F.length(packed) == _PACKED_BYTES, F.lower(F.hex(packed))).otherwise(
        unpadded
    )
