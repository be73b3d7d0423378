"""storeledger: sales receipts as Spark DataFrames and streams.

The library turns a log of JSON sales receipts (one message per receipt, read
from a topic log or a landed Parquet copy of it) into store totals, keeps
running totals across streaming restarts, and maintains daily totals per store
exactly once by committing them together with the offsets they consumed.

Layout:

* ``schemas``     - column layouts of the log, receipts and stored tables.
* ``sources``     - reading the log as a batch or a stream, and stored tables.
* ``sinks``       - publishing envelopes, the exactly-once daily-totals journal.
* ``functions``   - column expressions: JSON decode/encode, text coercion, dates.
* ``operators``   - DataFrame -> DataFrame transformations (totals, offsets,
                    audits, exports).
* ``plans``       - named batch jobs over a folder of tables.
* ``streaming``   - the streaming jobs (running totals, daily totals, landing,
                    reports).
"""

from storeledger.session import (
    AT_MOST_ONCE_CONF,
    build_session,
    fresh_folder,
    scratch_root,
    stream_partitions,
)

__all__ = ["AT_MOST_ONCE_CONF", "build_session", "fresh_folder", "scratch_root", "stream_partitions"]
