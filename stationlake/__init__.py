"""Spark-native daily weather-station batch analytics.

The package lands readings API payloads, flattens and types them, resolves
late revisions, and builds station and calendar dimensions with wide and long
fact tables.  Data-quality checks gate every layer.  Everything is expressed
with DataFrame operations so that Catalyst plans the work and the cluster
scales it.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
