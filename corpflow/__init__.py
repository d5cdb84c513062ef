"""Company analytics on Spark.

Batch jobs over a company registry and cross-border payment data: snapshot
selection, cleaning, entity resolution, relationship graphs, change logs,
per-company risk indicators, keyword classification, scorecards and monthly
reports. Every job is a function from DataFrames (or a data folder) to a
DataFrame, planned by Catalyst; rules, code lists and weights are parameters.
"""

__version__ = "0.1.0"
