"""Column expressions used throughout the warehouse."""

from barlake.functions.columns import (
    clean_double,
    epoch_micros,
    floor_hour,
    format_minute,
    format_second,
    lower_or_null,
    micros_of_second,
    ntz_literal,
    parse_minute,
    percent_change,
    round_to_second,
    ticker_key,
)
