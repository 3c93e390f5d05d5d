"""Text-corpus operators for preparing language-model training data on Spark.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface and a
``run_*`` job that applies it to the tables of a source directory.
"""
