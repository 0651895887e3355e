"""Column expressions shared by the operators; all run in the JVM."""

from candlewick.functions.numbers import change_pct, decimal_number, fixed_text, half_up_decimal, is_up
from candlewick.functions.text import excerpt, to_symbol
from candlewick.functions.times import iso_text, iso_to_ms, minute_label, ms_to_timestamp, window_end_ms

__all__ = ["change_pct", "decimal_number", "excerpt", "fixed_text", "half_up_decimal", "is_up",
           "iso_text", "iso_to_ms", "minute_label", "ms_to_timestamp", "to_symbol", "window_end_ms"]
