"""End-to-end jobs that read input, run analyses, write the results and log a summary."""
