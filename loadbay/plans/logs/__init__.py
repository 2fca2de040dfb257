"""Collect and analyze the job history and task logs of load jobs."""
