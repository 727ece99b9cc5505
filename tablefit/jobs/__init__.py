"""Batch jobs that read from an input directory and publish results to an output directory."""
