"""waitlens: first-job wait-time analytics for batch-scheduler accounting records on Spark.

The library turns raw scheduler accounting records into a table of each user's *first jobs*
per job class, with how long each waited to start, publishes that table partitioned by year
and class, and derives the dashboard and CLI reports from it. Every function takes and
returns Spark DataFrames, so the work runs on the cluster.
"""

from waitlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
