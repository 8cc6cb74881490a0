"""Structured Streaming jobs; they reuse the batch transforms of ``reelkit.operators``."""
