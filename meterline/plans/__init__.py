"""Jobs over a tables folder: facts, dimensions, reports, quality checks and warehouse loads.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame; jobs that
store or export data also write it, under the shared work folder of the
session (see ``meterline.workspace``).
"""
