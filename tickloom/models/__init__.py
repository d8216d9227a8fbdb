"""Models trained on ticks and posts."""
