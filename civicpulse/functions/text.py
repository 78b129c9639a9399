"""Text columns: code tests, address and UUID splitting, message cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing ".<lower-case uuid>" (8-4-4-4-12 hex digits) appended to a member address.
_UUID_SUFFIX = r"(?s)^(.*)\.([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the text is non-empty and made only of ASCII digits 0-9."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or empty after trimming spaces."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def has_uuid_suffix(address: Column | str) -> Column:
    """True when the address ends with a dot and a lower-case UUID."""
    return F.coalesce(_col(address).rlike(_UUID_SUFFIX), F.lit(False))


def address_part(address: Column | str) -> Column:
    """The address without a trailing ``.<uuid>``; the whole text when there is none."""
    a = _col(address)
    return F.when(has_uuid_suffix(a), F.regexp_extract(a, _UUID_SUFFIX, 1)).otherwise(a)


def uuid_part(address: Column | str) -> Column:
    """The trailing UUID of an address, or null."""
    a = _col(address)
    return F.when(has_uuid_suffix(a), F.regexp_extract(a, _UUID_SUFFIX, 2))


def strip_newlines(c: Column | str) -> Column:
    """Remove every line-feed character."""
    return F.translate(_col(c), "\n", "")


def place_key(name: Column, province: Column, region: Column) -> Column:
    """Cache key ``name_province_region``."""
    return F.concat_ws("_", name, province, region)


def address_forms(name: Column, province: Column, region: Column) -> Column:
    """Address forms tried in order: name+province+region, name+province, name+Italy, name."""
    return F.array(
        F.concat_ws(" ", name, province, region),
        F.concat_ws(" ", name, province),
        F.concat_ws(" ", name, F.lit("Italy")),
        name,
    )
