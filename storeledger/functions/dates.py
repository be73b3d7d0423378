"""Sales dates.

The sales date of a message is the UTC calendar date of its timestamp. It is
computed from epoch microseconds so the result does not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# The column that holds the time at which a message's batch began.
BATCH_TIME = "batch_time"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp column."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def today_in_session() -> Column:
    """Today's date in the session time zone."""
    return F.current_date()


def processing_date() -> Column:
    """The UTC date on which a message's batch first began.

    The streaming jobs add ``BATCH_TIME`` to the stream itself, where Spark keeps
    the time of each batch in the checkpoint: a batch that dies and is replayed
    later has the same one again.
    """
    return utc_date(F.col(BATCH_TIME))
