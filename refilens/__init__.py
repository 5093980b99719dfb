"""refilens: refinance targeting on Spark.

Links borrower, loan, market and engagement tables, resolves duplicate
identities, selects and tiers loans worth refinancing, publishes audience runs
and computes the dashboard's metrics, all as DataFrame jobs.
"""

__version__ = "0.1.0"
