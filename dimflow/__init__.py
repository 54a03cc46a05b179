"""dimflow: keep dimension tables in step with a database change topic, on Spark.

The package cleans raw JSON change records, routes them by a configuration table that may change
while the job runs, cuts each record down to its configured columns and folds inserts, updates and
deletes into the current image of every dimension table. Fact records are enriched by looking the
images up; text streams get running word counts; date, JSON and column-name helpers are column
expressions. The same DataFrame transformations serve batch jobs and Structured Streaming.

Layout:
    functions/  column expressions (time formats, name case, word split, JSON checks)
    sources/    table, topic and configuration readers
    operators/  DataFrame -> DataFrame steps (clean, route, cut, fold, look up, count)
    sinks/      retry-safe writers (cell log, images, quarantine, partitioned folders, topics)
    plans/      whole jobs over a folder of tables, each (spark, tables_dir) -> DataFrame
    streaming/  the long-running forms of the jobs, with checkpoints
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
