"""revlens: revenue-operations analytics on Spark.

The package turns raw SaaS feeds (CRM, billing, product analytics, support,
sales calls, ads, a web gateway and marketing touches) into conformed tables
and revenue, retention, funnel and churn-risk metrics.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst sees one plan per job.

Layout:
    functions   column expressions shared by operators (normalisation, JSON)
    sources     declared schemas, feed loaders with rejects, table storage
    operators   DataFrame -> DataFrame logic, grouped by business area
    plans       jobs of (spark, tables_dir) that read the feeds and run operators
    streaming   Structured Streaming versions of the live paths
"""

__version__ = "0.1.0"
