"""Table operators that take DataFrames and return DataFrames or a small set of fitted parameters."""
