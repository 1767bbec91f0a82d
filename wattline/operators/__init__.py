"""Table operators of the telemetry export, each a function from DataFrames to a DataFrame."""
