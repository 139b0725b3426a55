"""Batch jobs that read an input, run several operators and publish the results to an output directory."""
