"""shoplens: retail demand analytics on Spark.

Daily sales lines of a chain of shops are cleaned, enriched with shop, item,
category, calendar and exchange-rate lookups, rolled up by month, shop and
item, profiled, encoded as feature vectors and used to train regression
models of monthly units sold.  Every step is a DataFrame transformation or a
built-in MLlib stage, so Spark plans, partitions and distributes the work.
"""

__version__ = "0.1.0"
