"""epiframe: epidemic case-count analytics as Spark DataFrame and MLlib jobs.

The package turns three kinds of tables into reports, checks and models:

* country snapshots (one published row per country and week),
* the raw county feed (one row per area, day and revision),
* model predictions (rows of the prediction files of regression models).

Subpackages:

* ``functions`` - column expressions (rates, residuals, rounding, hashing).
* ``sources``   - readers and writers: Parquet tables, CSV prediction files,
  text reports, and the batch loaders that keep tables current.
* ``operators`` - DataFrame operators: cleaning, summaries, rankings,
  diagnostics, sampling, exact quantiles and the MLlib model steps.
* ``plans``     - named jobs over a folder of tables, one per report or check.
* ``streaming`` - Structured Streaming jobs over landing folders.

Nothing runs on import and the caller owns the SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
