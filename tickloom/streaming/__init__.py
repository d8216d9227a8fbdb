"""Structured Streaming jobs. Each resumes from its checkpoint directory (``progress``) on restart."""
