"""End-to-end compositions of operators: the network report, ticket tables and loads,
and the ERP dimensions. Each takes DataFrames and parameters and returns a DataFrame."""
