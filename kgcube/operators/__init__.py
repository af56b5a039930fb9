"""Graph operators as DataFrame transformations.

Each function takes edge (and type) DataFrames and returns a DataFrame; none
of them triggers a Spark job.  ``kgcube.graph.QuadGraph`` wraps them as
methods.
"""
