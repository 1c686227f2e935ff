"""scrubline: cleaning animal-shelter outcome exports with Spark DataFrames.

The package turns raw outcome records (as parquet tables or raw CSV text) into
clean, typed records: null-like field text becomes null, names are reduced to
ASCII letters and digits, dates are parsed strictly, the month-year text is
split, and missing values are filled from each outcome type's most common
subtype.  Every step is a ``DataFrame -> DataFrame`` function so it can be
composed, and every step is written with built-in Spark expressions so the
work stays in the JVM and scales with the cluster.

Sub-packages:

* ``functions``  column expressions (null tokens, name cleaning, date parsing)
* ``operators``  row-set operators (modes, imputation, numbering, sampling,
  sketches, the learned imputer)
* ``sources``    readers for the parquet tables, raw CSV text and CSV sinks
* ``plans``      the cleaning jobs and reports composed from the above
* ``streaming``  Structured Streaming versions of the jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
