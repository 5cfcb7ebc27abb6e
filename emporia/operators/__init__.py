"""DataFrame operators: each takes DataFrames and parameters and returns a DataFrame.

They declare plans only; Catalyst chooses joins, pushes filters into scans
and prunes columns. The same operators serve batch jobs and micro-batches.
"""
