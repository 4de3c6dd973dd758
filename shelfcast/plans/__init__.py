"""End-to-end batch jobs.

Each job takes a SparkSession and the location of the input tables, and returns its result as a
DataFrame. Jobs that persist data also take an ``output`` directory and write to a subdirectory
named after the job.
"""
