"""Structured Streaming jobs that resume from checkpoints and apply each batch exactly once."""
