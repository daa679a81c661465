"""End-to-end jobs that read a directory of input tables and publish results."""
