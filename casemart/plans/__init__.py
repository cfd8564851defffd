"""Batch jobs that load requests from landed files into the star schema and build its reports."""
