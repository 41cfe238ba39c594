"""Portfolio advice and market data jobs for Apache Spark.

``plans`` and ``streaming`` contain the runnable jobs. They read and write through ``sources`` and
apply the DataFrame transformations in ``operators`` and ``models``, which build on the column
expressions in ``functions`` and the skew-resistant primitives in ``distributed``.
``storage`` manages the underlying directories for outputs and intermediate tables.
"""
