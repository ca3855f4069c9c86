"""Batch jobs.

Each job takes a SparkSession and its input tables, as a folder or as DataFrames keyed by name, and
returns a DataFrame. Jobs that write output also take an `output_dir`, which defaults to a new
folder under the cluster's shared checkpoint folder.
"""
