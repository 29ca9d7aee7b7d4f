"""railpulse: transit-delay and rider-post analytics on Apache Spark.

The package turns a realtime trip-update feed (GTFS-Realtime poll files), the static
schedule files and an archive of rider posts into windowed line delays, clean topic
records, relational tables and monitoring reports.  Every operator is a plain function
from DataFrame to DataFrame (or Column to Column), so the same code runs as a batch
replay over an archive or as a Structured Streaming query.
"""

__all__ = ["config"]
