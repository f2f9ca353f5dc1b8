"""roastery: a Spark-native sales warehouse for a chain of coffee shops.

Raw store, product, sales and rating records are ingested from files or a
relational database, cleaned into a day-partitioned star schema (three
dimensions and a sales fact), and summarised into reports on revenue,
ratings, products and data quality. Every step is a DataFrame, SQL or
Structured Streaming job built from Spark's own operators.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
