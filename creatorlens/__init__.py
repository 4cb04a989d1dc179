"""creatorlens: creator-platform analytics on Spark.

From tables of creator accounts, shows, episodes, lifecycle events, listening
and revenue, the package builds a checked star schema and computes conversion
funnels, daily KPIs, A/B readouts with intervals, and enrollment and churn
scores with ranked target lists. Every operator is a function from DataFrames
to a DataFrame, so Catalyst plans each report end to end.
"""

__version__ = "0.1.0"
