"""Order and correlation ids derived from the request key.

The order service mints random UUIDs per request. A batch rerun or a replayed
micro-batch would then mint new ids and defeat deduplication, so ids here are
a function of a caller-supplied unique request key: an MD5 digest formatted
as a UUID (8-4-4-4-12 hexadecimal digits). They are unique per key and
stable across reruns, but guessable; they never depend on the request body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_ID_PREFIX = "ORD-"


def uuid_form(hex32: Column) -> Column:
    """Format 32 hexadecimal digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def order_id_for(request_key: Column) -> Column:
    """``ORD-`` plus an upper-case UUID form, 40 characters."""
    digest = F.md5(F.concat(F.lit("order:"), request_key))
    return F.concat(F.lit(ORDER_ID_PREFIX), F.upper(uuid_form(digest)))


def correlation_id_for(request_key: Column) -> Column:
    """A lower-case UUID form, independent of the order id."""
    return uuid_form(F.md5(F.concat(F.lit("corr:"), request_key)))


def random_order_id() -> Column:
    """A random id, as the service mints one per request (not replay-safe)."""
    return F.concat(F.lit(ORDER_ID_PREFIX), F.upper(F.uuid()))


def random_correlation_id() -> Column:
    return F.uuid()
