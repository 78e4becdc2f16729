"""Restart-safe Parquet tables on the cluster's shared file system.

Every write goes to a new directory and is committed with a single rename. Data from earlier
runs is never modified or deleted, so a job can be stopped at any point and rerun.
"""
