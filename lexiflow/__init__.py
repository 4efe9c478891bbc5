"""lexiflow: corpus text analytics on Spark.

Clean and tokenise song lyrics, attach sentiment lexicons, score polarity and
emotions by group and over time, fit trends, build document-term matrices and
find topics and clusters with MLlib.  Every operator is a plain function over
DataFrames or Columns, so steps compose with ``DataFrame.transform`` and run on
any Spark cluster.

Sub-packages:

* ``lexiflow.functions`` - Column -> Column expressions (cleaning, buckets, labels).
* ``lexiflow.sources``   - table schemas, readers, writers and run folders.
* ``lexiflow.operators`` - DataFrame -> DataFrame operators.
* ``lexiflow.plans``     - end-to-end jobs that read tables from a folder.
* ``lexiflow.streaming`` - the same jobs kept current from a stream of deliveries.
"""

__version__ = "0.1.0"
