"""Batch jobs that read inputs, compose operators, and report and write the results.

Every job is safe to interrupt at any point and rerun.
"""
