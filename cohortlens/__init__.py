"""cohortlens: Spark analytics for emergency-room operations, a photo-sharing network and ad campaigns.

Every analysis is a lazy function from DataFrames to a DataFrame built from built-in Spark
expressions, so Catalyst plans it and it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.2.0"
