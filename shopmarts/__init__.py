"""Retail order analytics on Spark.

Typed ingestion of an online shop's exports, staging and enrichment models, four marts
(customers, products, orders, daily sales), a data-quality suite, partitioned publishing,
incremental refresh, change-log replication and streaming maintenance of the marts.

Every transformation is a function from DataFrames to DataFrames; reading and writing
happen at the edges, in ``shopmarts.sources`` and ``shopmarts.plans.publish``.
"""

from shopmarts.settings import RunParams, DEFAULT_RUN

__all__ = ["RunParams", "DEFAULT_RUN"]
