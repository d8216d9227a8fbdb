"""Batch jobs that read from and write to locations chosen by the caller."""
