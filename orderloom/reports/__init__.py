"""Report functions that transform order tables into result DataFrames."""
