"""tributary: road-traffic, sensor, ledger, wide-column, graph and document jobs on Spark.

Every job is a function that builds a DataFrame plan from input tables; no table
data is collected to the driver, only single values such as convergence counts in
iterative graph jobs or the last load bookmark.
"""

__version__ = "0.1.0"
