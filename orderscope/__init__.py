"""Retail order analytics on Spark.

Pipelines for on-time delivery and lead times, vendor-direct order lifecycles,
freight costs, reconciliation of orders with clickstream, marketing
attribution, negative-margin monitoring and store fulfilment eligibility,
plus incremental loads that absorb late data.  Every pipeline is a function
from DataFrames to a DataFrame built from Spark's own operators, so Catalyst
plans it and the work runs on the executors.
"""

__all__ = ["config", "session", "jobs"]
