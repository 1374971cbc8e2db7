"""Jobs: each function takes (spark, data_dir), reads the input tables under
data_dir and returns the job's result as a DataFrame. The SQL constants beside
them state the same results in DuckDB's dialect for the default parameters and
are used by the test suite as independent checks."""
