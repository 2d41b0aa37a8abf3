"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
persist data also take an `output` directory and write to fixed subdirectories under it.
"""
