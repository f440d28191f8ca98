"""sluice: lake, change-data and event-stream pipelines on Apache Spark.

The package is organised by role:

* ``sources``   readers for files, database tables and message topics
* ``sinks``     writers for files, lake tables, database tables and topics
* ``functions`` column expressions (typing, JSON, codes, wire formats)
* ``operators`` DataFrame -> DataFrame transformations
* ``streaming`` Structured Streaming jobs with checkpoints and exactly-once sinks
* ``plans``     end-to-end jobs that read the raw tables of a folder and run
                the operators; each takes ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
