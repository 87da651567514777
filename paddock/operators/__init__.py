"""DataFrame operators. Each takes and returns DataFrames; key columns are
explicit, and nothing is collected to the driver."""
