"""Used-vehicle market ingestion and analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` handles I/O. ``plans`` and ``streaming`` compose these into runnable jobs.
"""

__version__ = "0.1.0"
