"""Multi-step jobs shared across businesses: building databases, loading rows and publishing reports."""
