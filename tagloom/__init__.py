"""Train and apply question tagging models on Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``learning`` the
distributed trainer and ``sources`` the readers and writers. ``jobs`` and ``streaming`` combine them
into path-based entry points, and ``plans`` into named queries over one data folder.
"""

__version__ = "0.1.0"
