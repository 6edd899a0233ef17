"""Analytics operators: each takes DataFrames and returns a lazy DataFrame.

Modules: ``prepare`` (derived columns), ``filters`` (sidebar filters and
KPI cards), ``churn``, ``cohorts``, ``signals`` (usage and support),
``revenue``, ``survival``, ``findings``, ``quality``, ``joins`` (hot-key
split join), ``risk``, ``lifetime`` and ``alerts``.
"""
