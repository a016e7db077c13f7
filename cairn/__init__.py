"""cairn: clustering and tabular-model jobs written as Spark DataFrame operators.

The package is organised by concern:

* ``cairn.functions``  column expressions (vector checks, distances, keyed randomness, text)
* ``cairn.operators``  DataFrame-in, DataFrame-out operators (k-means, generation,
  preparation, profiling, evaluation, models)
* ``cairn.sources``    reading tables and text point files, writing point and CSV files
* ``cairn.plans``      the named jobs, each a function of ``(spark, base_dir)``
* ``cairn.streaming``  incremental loaders built on Structured Streaming
"""

__version__ = "0.1.0"
