"""Hiring analytics on Spark.

Loads departments, jobs and hires from raw submissions (row feeds, JSON
batches and CSV files), cleans and checks them, merges each submission all
or nothing, and reports hires per department, job and quarter and the
departments hiring above the mean.  Every step is a DataFrame plan that
Spark distributes; see the README for the layout.
"""

__all__ = ["specs"]
