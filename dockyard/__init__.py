"""dockyard: bike-share, text and event-stream analytics on Spark.

The package is a set of lazy DataFrame-to-DataFrame functions:

* ``sources``   - typed readers for landed CSV lines, JSON envelopes and topic captures
* ``functions`` - Column expressions (UTC calendar parts, word tokens, hashed draws, JSON)
* ``operators`` - reusable relational building blocks (neighbour rows, dense numbering,
  iterative graph and clustering steps, profiling)
* ``plans``     - the jobs themselves, each a function of ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming jobs with checkpointed, restartable sinks
"""

__version__ = "0.1.0"
