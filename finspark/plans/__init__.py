"""Reports and mart jobs composed from the operators.

Each module exposes DataFrame-level report functions (taking input frames and
parameters) and ``run_*`` jobs taking ``(spark, source_dir)`` that read a source
directory of Parquet extracts and run the report with its standard parameters.
"""
