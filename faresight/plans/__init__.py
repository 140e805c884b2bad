"""The analyses: trip reports, fraud reports, profiles and batch jobs.

Each analysis is a function of DataFrames. ``run_<name>`` variants take a Spark session and the
folder that holds the tables, load what the analysis reads, and return its result.
"""
