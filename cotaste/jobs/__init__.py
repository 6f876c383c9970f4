"""Batch jobs that read and write text files, running the four stages individually or as a pipeline."""
