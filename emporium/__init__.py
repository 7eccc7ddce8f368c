"""emporium: marketplace order analytics on Apache Spark.

Loads marketplace extracts into keyed tables, builds the order-item fact and
computes customer, seller, product, payment, review and geography reports as
Spark DataFrame jobs.
"""

__version__ = "0.1.0"
