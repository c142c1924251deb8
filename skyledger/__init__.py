"""skyledger: aircraft state-vector analytics on Spark.

Decodes landed JSON snapshots of aircraft state, cleans them, flags speed and
altitude anomalies, summarises traffic by country and altitude band, keeps a
deduplicated trajectory history and answers live-view questions.  Every step is
a DataFrame -> DataFrame function; storage and streaming jobs sit at the edges.
"""

__all__ = ["schemas"]
