"""paylens: card-payment analytics on Spark.

Loads raw payment, company, user, card and product files into a validated star
schema, answers business questions about them, and computes distributions,
correlations, regressions and normality tests, alongside table-level jobs for
word counts, key/value inversion, nested-data flattening and measurement
conversion.  Every operator is a function from DataFrames to DataFrames built on
the public PySpark API; the ``plans`` modules wire them to raw folders.
"""

__version__ = "0.1.0"
