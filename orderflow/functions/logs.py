"""Fields of the order service's log lines as column expressions.

Six messages matter. Each is found by its phrase anywhere in the line, since
the logger prefix varies between nodes; its fields follow as ``name: value``
pairs separated by ``, ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trace stages and the phrase that marks each one in a log line.
STAGE_PHRASES = [
    ("received", "Order request received"),
    ("preparing", "Preparing to send event"),
    ("sent", "Event sent to Kafka"),
    ("send_failed", "Failed to send event"),
    ("created", "Order created successfully"),
    ("create_failed", "Failed to create order"),
]
STAGES = [s for s, _ in STAGE_PHRASES]

# Which fields each stage's message carries (besides correlationId).
STAGE_FIELDS = {
    "received": {"customer_id"},
    "preparing": {"order_id", "size"},
    "sent": {"order_id", "partition", "offset", "duration_ms"},
    "send_failed": {"order_id", "duration_ms", "error"},
    "created": {"order_id", "duration_ms"},
    "create_failed": {"duration_ms"},
}

# A leading timestamp, "2026-03-01 00:00:00.002" or "2026-03-01T00:00:00.002Z".
LOG_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)Z?"


def stage(line: Column) -> Column:
    """The stage whose phrase comes first in the line, or NULL; an error text may quote other messages."""
    phrase = F.regexp_extract(line, "|".join(p for _, p in STAGE_PHRASES), 0)
    expr = None
    for name, own in STAGE_PHRASES:
        expr = F.when(phrase == own, name) if expr is None else expr.when(phrase == own, name)
    return expr


def _extract(line: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit(""))


def _rest_of_line(line: Column, name: str) -> Column:
    """What follows ``name: `` to the end of the line, which may be empty; NULL when absent."""
    return F.when(line.contains(f"{name}: "), F.regexp_extract(line, rf"(?s){name}: (.*)", 1))


def log_time(line: Column) -> Column:
    day = F.regexp_extract(line, LOG_TIME_PATTERN, 1)
    clock = F.regexp_extract(line, LOG_TIME_PATTERN, 2)
    return F.when(day != F.lit(""), F.try_to_timestamp(F.concat_ws(" ", day, clock)))


def fields(line: Column) -> dict[str, Column]:
    """Every field that can follow a message, as typed columns (NULL when absent)."""
    customer = _rest_of_line(line, "customerId")
    return {
        "correlation_id": _extract(line, r"correlationId: ([^,]*)"),
        "order_id": _extract(line, r"orderId: ([^,]*)"),
        "customer_id": F.when(customer != F.lit("null"), customer),
        "size": _extract(line, r"size: (\d+) bytes").try_cast("bigint"),
        "partition": _extract(line, r"partition: (-?\d+)").try_cast("int"),
        "offset": _extract(line, r"offset: (-?\d+)").try_cast("bigint"),
        "duration_ms": _extract(line, r"durationMs: (-?\d+)").try_cast("bigint"),
        "error": _rest_of_line(line, "error"),
    }
