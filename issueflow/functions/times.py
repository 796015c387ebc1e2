"""Reading tracker time text as instants, without trusting its form.

Documents keep times as text in several forms. Only three are read; any other
text, including empty text, gives NULL instead of a guess:

* ``YYYY-MM-DDTHH:MM:SS.fff+hhmm`` (milliseconds and a UTC offset);
* ``YYYY-MM-DD HH:MM:SS`` in UTC;
* ``YYYY-MM-DD`` as midnight UTC.

Every form is rewritten to one text with an explicit offset and parsed with
one pattern, so the session time zone never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted forms of time text.
OFFSET_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"
UTC_SECONDS_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"

_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSZ"


def epoch_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 UTC (with milliseconds) of ``text``, or NULL."""
    normal = (
        F.when(text.rlike(OFFSET_FORM), F.regexp_replace(text, "T", " "))
        .when(text.rlike(UTC_SECONDS_FORM), F.concat(text, F.lit(".000+0000")))
        .when(text.rlike(DATE_FORM), F.concat(text, F.lit(" 00:00:00.000+0000")))
    )
    ts = F.try_to_timestamp(normal, F.lit(_PATTERN))
    return F.unix_micros(ts) / F.lit(1_000_000.0)
