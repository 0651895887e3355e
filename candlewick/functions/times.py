"""Time expressions: ISO-8601 text, epoch milliseconds and bar labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted feed time text: date, 'T', time, an optional fraction of 1 to 6 digits,
# then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

ISO_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def iso_to_ms(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 instant with 'Z' or an offset.

    Digits below the millisecond are dropped, not rounded; text of any other
    form, or naming no real date, gives null.
    """
    instant = F.when(text.rlike(ISO_INSTANT_PATTERN), text).try_cast("timestamp")
    return F.unix_millis(instant)


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null stays null."""
    return F.timestamp_millis(ms)


def iso_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in a UTC session, so text order is time order."""
    return F.date_format(ts, ISO_TEXT_FORMAT)


def minute_label(ts: Column) -> Column:
    """Hour and minute of a timestamp, ``HH:mm``, in the session zone (UTC for our jobs)."""
    return F.date_format(ts, "HH:mm")


def window_end_ms(ms: Column, width_ms: int) -> Column:
    """End of the epoch-aligned window of ``width_ms`` that holds the instant ``ms``."""
    return ms - F.pmod(ms, F.lit(width_ms)) + F.lit(width_ms)
