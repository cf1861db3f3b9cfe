"""Time parsing and formatting that does not depend on the session time zone.

Price times are exchange wall-clock texts and stay zoneless.  News publish times
are ISO 8601 instants with an offset; they are converted to UTC by arithmetic on
the offset, so the answer is the same in any session zone and across DST changes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored bar time: exactly yyyy-MM-dd HH:mm:ss.
PRICE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Provider publish time: yyyy-MM-ddTHH:mm:ss, optional fraction of any length, then Z or
# +hh:mm / -hh:mm of less than a day.
NEWS_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)
# Length of HH:mm:ss with a fraction in microseconds; further digits are cut off.
_LONGEST_TIME = 15


def parse_price_time(text: Column) -> Column:
    """Zoneless timestamp of a stored bar time; null unless the text is a real time."""
    return _try_ntz(F.when(text.rlike(PRICE_TIME_PATTERN), text))


def _try_ntz(text: Column) -> Column:
    """Text to a zoneless timestamp; impossible dates and hours give null, not an error."""
    return text.try_cast("timestamp_ntz")


def parse_news_time(text: Column) -> Column:
    """UTC instant, without zone, of an ISO 8601 publish time; null for other text.

    One regular-expression test validates the layout; the fields then sit at fixed
    places from the start (date, time) and from the end (zone), so substrings read
    them without further pattern matching.
    """
    ok = text.rlike(NEWS_TIME_PATTERN)
    n = F.length(text)
    utc = text.endswith("Z")
    zone_len = F.when(utc, F.lit(1)).otherwise(F.lit(6))
    local = _try_ntz(
        F.when(
            ok,
            F.concat(text.substr(F.lit(1), F.lit(10)), F.lit(" "),
                     text.substr(F.lit(12), F.least(n - zone_len - 11, F.lit(_LONGEST_TIME)))),
        )
    )
    sign = F.when(text.substr(n - 5, F.lit(1)) == "-", -1).otherwise(1)
    hours = text.substr(n - 4, F.lit(2)).try_cast("int")
    minutes = text.substr(n - 1, F.lit(2)).try_cast("int")
    offset_minutes = F.when(utc, F.lit(0)).otherwise(sign * (hours * 60 + minutes))
    return F.timestamp_add("MINUTE", -offset_minutes, local)


def wall_clock_text(ts: Column) -> Column:
    """A zoneless timestamp as yyyy-MM-dd HH:mm:ss, fractions cut off."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)
