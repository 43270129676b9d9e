"""ledgerlens: find and explain unusual days in payment metrics with Spark.

Payments are rolled up into daily cells, every level, member and metric
series is scored against its own trailing baseline, and each overall anomaly
is linked to the segments that moved with it. See README.md.
"""

__version__ = "0.1.0"
