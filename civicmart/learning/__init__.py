"""Machine learning on requests: prediction, forecasting, clustering, categorisation and themes."""

# Spark's solvers require an iteration limit. This one is so high that only the tolerance applies.
UNLIMITED_ITERATIONS = 2**31 - 1
