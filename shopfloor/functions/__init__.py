"""Column helpers shared by the operators."""

from shopfloor.functions.numeric import pct2, rate4, ratio, round_dec, round_half_up
from shopfloor.functions.timeparts import date_key, parse_raw_timestamp, shift_of

__all__ = ["pct2", "rate4", "ratio", "round_dec", "round_half_up", "date_key",
           "parse_raw_timestamp", "shift_of"]
