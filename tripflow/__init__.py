"""tripflow: ride-event staging, tracking, flushing, trip assembly and search on Spark.

Modules: ``schemas`` (table layouts), ``functions`` (column expressions),
``sources`` (readers, the versioned table store, JSON and JDBC transfer),
``operators`` (DataFrame operators), ``plans`` (jobs over a folder of tables),
``streaming`` (Structured Streaming jobs) and ``session`` (engine settings).
"""

__version__ = "0.1.0"
