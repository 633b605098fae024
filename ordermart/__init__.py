"""ordermart: customer and sales analytics as Spark DataFrame jobs.

Raw customer, product, region and order exports are cleaned into staged
tables, orders are enriched with their customer and product, and marts answer
four business questions: who the most valuable customers are, how revenue
trends month by month, which customers are at risk of churn, and how fast the
business grows month over month.  A daily sales summary can be kept current
from a live order feed with Structured Streaming, and the project's declared
data checks run as Spark jobs.

Every transformation is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst can push filters into the Parquet
scans, prune columns and plan partial aggregation.
"""

__version__ = "0.1.0"
