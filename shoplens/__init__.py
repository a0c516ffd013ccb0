"""shoplens: e-commerce behaviour analytics on Spark.

The library turns a raw event log (impressions, clicks, cart additions and
purchases), an item catalogue and a user dimension into four marts - daily
overview, category sales, top items and cohort retention - and answers the
metric and report queries that dashboards run over them. Every step is a
function from DataFrames to DataFrames built from Spark's own operators, so
Catalyst plans, prunes and pushes down the whole pipeline.
"""

__version__ = "0.1.0"
