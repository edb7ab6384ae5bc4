"""Column expressions shared by the operators."""

from ledgerlens.functions.text import (blank, match_key_passage, present, strip_ws,
                                       url_host)
from ledgerlens.functions.dates import long_date, month_start, parse_post_date

__all__ = ["blank", "present", "strip_ws", "match_key_passage", "url_host",
           "parse_post_date", "month_start", "long_date"]
