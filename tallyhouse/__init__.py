"""tallyhouse: retail sales analytics on Spark DataFrames.

Raw sales lines and a product list are landed as text (bronze), cleaned and
enriched (silver), and aggregated into daily, product, city and event marts
(gold). Every step is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
