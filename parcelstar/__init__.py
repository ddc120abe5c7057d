"""parcelstar: an order and delivery events warehouse on Spark.

Events are landed from feeds (checked, deduplicated, numbered), cleaned into
staging tables, loaded into a star schema of hubs, couriers and calendar
days, and reported as on-time, delay and cost KPIs, as DataFrames, SQL
views or CSV files.
"""

__version__ = "0.1.0"
