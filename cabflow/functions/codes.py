"""Code-to-label decoding as literal map lookups (constant-folded, codegen friendly)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.schemas import PAYMENT_LABELS, PAYMENT_UNKNOWN_CODE, RATECODE_LABELS, VENDOR_LABELS


def decode_codes(col: Column, mapping: dict[int, str]) -> Column:
    """Label of an integer code; a code missing from ``mapping`` or NULL gives NULL."""
    literal_map = F.create_map(*chain.from_iterable((F.lit(k).cast("long"), F.lit(v)) for k, v in sorted(mapping.items())))
    return F.try_element_at(literal_map, col.cast("long"))


def default_out_of_range(col: Column, lo: int, hi: int, default: int) -> Column:
    """``default`` for a value outside [lo, hi]; NULL stays NULL."""
    return F.when(col.isNull(), F.lit(None)).when(~col.between(lo, hi), F.lit(default)).otherwise(col)


def vendor_label(code: Column) -> Column:
    return decode_codes(code, VENDOR_LABELS)


def ratecode_label(code: Column) -> Column:
    return decode_codes(code, RATECODE_LABELS)


def payment_label(code: Column) -> Column:
    """Payment label after mapping unknown codes to the 'Unknown' code."""
    lo, hi = min(PAYMENT_LABELS), max(PAYMENT_LABELS)
    return decode_codes(default_out_of_range(code, lo, hi, PAYMENT_UNKNOWN_CODE), PAYMENT_LABELS)
