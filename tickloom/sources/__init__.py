"""Readers and writers: input tables, topics, history files, the lake and stored result tables."""
