"""adtally: incremental ingestion and analysis of mobile ad-revenue reports on Spark.

Landed service responses (aggregate JSON records, impression-level and user-level CSV shards)
are typed against declared schemas, merged into day-partitioned tables so that the newest
delivery of every business key wins, tracked in a load ledger for safe reruns and backfills,
and summarised into revenue rollups.  Everything is expressed with the DataFrame API.
"""

__all__ = ["specs", "session"]
