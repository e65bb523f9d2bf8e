"""pqrforge: prepare molecular structures for electrostatics solvers with Spark.

The library ingests whole collections of coordinate files (PDB), topology
files (ITP) and radius tables, stored as one row per text line, into typed
DataFrames; it reports malformed or mismatched inputs, gives every atom its
charge, radius and chain, labels bonded terms and renders one PQR file per
structure.  Every step is a DataFrame -> DataFrame function built from Spark's
own joins, aggregates, windows and expressions, so the same code runs on a
laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
