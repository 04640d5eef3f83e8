"""End-to-end jobs that load tables by path, apply operators and publish the results."""
