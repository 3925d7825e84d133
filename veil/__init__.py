"""veil: de-identification of clinical data as Spark DataFrame jobs.

Operators take and return DataFrames; jobs in ``veil.plans`` read the raw tables from a folder and compose them.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
