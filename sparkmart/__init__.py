"""sparkmart: a PySpark library for a retail order warehouse.

It cleans and deduplicates landed change feeds, answers analytical questions
(joins, subqueries, aggregates, windows, top-k), checks data quality, loads
facts incrementally with upserts and soft deletes, keeps type-1 and type-2
dimensions, builds a star schema, and runs bronze/silver/gold pipelines over
Parquet -- all as DataFrame / Spark SQL / Structured Streaming jobs.

Layout:
    sources/    readers and writers (tables, Parquet, CSV, JSON, lake layers)
    functions/  column expressions (exact money, text keys, nested accessors)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the named jobs, each taking (spark, data_dir)
    streaming/  the streaming upsert job
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
