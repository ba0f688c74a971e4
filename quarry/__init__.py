"""quarry: log, clickstream, traffic, text, order, message and cell-store analytics on Spark.

* ``quarry.plans`` - the jobs, each a function of ``(spark, folder)`` returning a DataFrame;
* ``quarry.operators`` - reusable DataFrame operators (joins, aggregates, windows, sets, cells, user code);
* ``quarry.functions`` - column expressions (splitting, addresses, collections);
* ``quarry.sources`` - tables, files, catalog, JDBC and topic sources and sinks;
* ``quarry.streaming`` - Structured Streaming sources, sinks and jobs;
* ``quarry.session`` - session settings and the shared work folder;
* ``quarry.cli`` - the command-line entry point.
"""
