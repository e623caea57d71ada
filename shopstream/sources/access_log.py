"""Parsing raw web-server lines.

Lines are split on single spaces and read by token position (from 0): the
client address is token 0, tokens 3-4 hold ``[dd/MMM/yyyy:HH:mm:ss +zone]``
(English month abbreviation, 24-hour clock, numeric zone offset), token 6 is
the path with its query string, token 9 the byte count and token 11 the
referer in double quotes. A line is bad when it has fewer than 12 tokens or
its time does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import strict_integer

# Log time format inside the brackets (24-hour clock; numeric offset).
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
MIN_TOKENS = 12


def parse_access_log(log: DataFrame, line: str = "line") -> DataFrame:
    """All lines with ``ip, event_ts, path, bytes, referer`` and ``is_good``.

    ``event_ts`` is the logged instant in UTC; ``bytes`` is NULL unless
    token 9 is a decimal integer; ``referer`` loses its surrounding quotes.
    """
    tokens = F.split(F.col(line), " ", -1)
    stamp = F.regexp_extract(
        F.concat_ws(" ", F.get(tokens, 3), F.get(tokens, 4)), r"^\[([^\]]*)\]$", 1
    )
    event_ts = F.try_to_timestamp(stamp, F.lit(LOG_TIME_FORMAT))
    long_enough = F.size(tokens) >= F.lit(MIN_TOKENS)
    return log.select(
        *[c for c in log.columns if c != line],
        F.col(line),
        F.get(tokens, 0).alias("ip"),
        F.when(long_enough, event_ts).alias("event_ts"),
        F.get(tokens, 6).alias("path"),
        strict_integer(F.coalesce(F.get(tokens, 9), F.lit("")), "bigint").alias("bytes"),
        F.regexp_replace(F.get(tokens, 11), r'^"|"$', "").alias("referer"),
        (long_enough & event_ts.isNotNull()).alias("is_good"),
    )


def requests(log: DataFrame) -> DataFrame:
    """Parsed requests: ``seq, ip, event_ts, path, bytes, referer`` (plus
    ``arrival_ts`` when the input has it); bad lines are skipped."""
    keep = [c for c in ("seq", "arrival_ts") if c in log.columns]
    return parse_access_log(log).filter("is_good").select(*keep, "ip", "event_ts", "path", "bytes", "referer")


def quarantined_lines(log: DataFrame) -> DataFrame:
    """Unparsable lines with their ``seq`` and raw text."""
    return parse_access_log(log).filter(~F.col("is_good")).select("seq", "line")
