"""grouprank: ranking candidates within groups on Spark.

The library turns a table of candidates (one row per offer, grouped by a
search session) into within-group features, learns a LambdaMART ranker
with grouped cross-validation, and writes one rank per candidate.

Modules:

- ``functions``: column expressions (duration and timestamp parsing,
  null-safe arithmetic, text tests) that stay inside whole-stage codegen.
- ``sources``: Parquet readers for offers, scores, calendars and sinks for
  rankings.
- ``operators``: DataFrame -> DataFrame operators: session windows, metrics,
  encoders, imputation, schema work, column selection, sampling, the ranker.
- ``plans``: the composite jobs that chain operators into feature tables and
  the end-to-end ranking, plus one job per named report.
- ``streaming``: Structured Streaming versions of the ranking and the session
  audit.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
