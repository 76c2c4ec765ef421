"""Batch jobs and reports. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a scratch directory that lasts for
the lifetime of the application. Each module has a ``<module>_sql`` counterpart with reference queries in
DuckDB SQL; the tests compare their results.
"""
