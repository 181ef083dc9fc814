"""Streaming jobs that update tables incrementally, applying each micro-batch exactly once."""
