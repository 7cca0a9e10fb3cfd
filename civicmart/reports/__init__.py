"""Dashboard metrics and analyses.

A ``requests`` parameter expects the dashboard DataFrame, with one row per request; ``staged``
expects the staging DataFrame. Every report aggregates before computing ranks or running totals, so
its window functions run over days or categories and never over individual requests.
"""
