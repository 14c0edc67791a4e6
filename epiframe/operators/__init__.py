"""DataFrame operators: cleaning, summaries, rankings, diagnostics, sampling,
exact quantiles and the MLlib model steps. Each takes and returns DataFrames;
column names follow the input tables."""
