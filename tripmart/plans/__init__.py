"""Batch jobs that transform raw files into the star schema and maintain the data lake."""
