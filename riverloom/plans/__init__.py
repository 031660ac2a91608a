"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``; see :class:`riverloom.sources.tables.Tables`.
"""
