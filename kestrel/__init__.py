"""kestrel: distinct-buyer retail popularity and k-center clustering with outliers on Spark.

Every public function takes and returns Spark DataFrames and builds a lazy plan;
the caller decides when to act and where to write.
"""

__version__ = "0.1.0"
