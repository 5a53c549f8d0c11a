"""cohortlake: curate and query a research biobank data lake with Spark.

Raw register deliveries, assay files and YAML descriptions (bronze) become
event, analyte and dataset tables (silver) and then search documents held in
index tables (gold). Cohort questions, searches and index maintenance are plain
functions over Spark DataFrames, so they scale with the cluster.

Subpackages
-----------
sources     readers and writers of lake files (tables, TSV, YAML, bulk NDJSON)
functions   column expressions (typing rules, ids, BMI, dates, paths, tokens)
operators   DataFrame operators (register, assays, cohorts, documents, search, indices)
plans       end-to-end jobs of the form ``job(spark, tables_dir)``
streaming   Structured Streaming versions of the ingest jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
