"""reelwise: a Spark-native movie recommendation library.

Every operator takes and returns Spark DataFrames.  The modules are grouped as

* ``sources``   - declared schemas, Parquet/CSV readers and table writers;
* ``functions`` - column expressions (validation, text cleaning, UTC time parts);
* ``operators`` - ingest, splits, statistics and every recommender;
* ``plans``     - whole jobs that read tables from a folder and return a result;
* ``streaming`` - Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"
