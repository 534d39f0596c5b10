"""Batch jobs that read from the given paths, run the operators and write the outputs."""
