"""Model fitting and prediction.

Spark aggregates rows into sums or counts. Solvers outside Spark use only these, never the raw rows.
"""
