"""Account-funnel analytics and transaction reconciliation on Spark DataFrames.

Every public operator takes DataFrames (and plain parameters) and returns a lazy
DataFrame; only the jobs in :mod:`fundlens.plans` and :mod:`fundlens.streaming`
write anything.  See ``README.md`` for the list of operators and how to run them.
"""

__version__ = "0.1.0"
