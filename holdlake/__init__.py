"""Load, store, audit and analyse a library system's hold history on Spark.

A *hold* is a borrower's reservation. Closed holds are extracted from the live system into dated
text files, loaded into a store, archived, reported on alongside checkouts and eventually purged.
"""

__version__ = "0.1.0"
