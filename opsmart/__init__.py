"""Spark reports, data quality checks and validated table updates for operational data."""

from opsmart.session import cluster_session, local_session
from opsmart.sources.lake import Lake
from opsmart.sources.versions import Version

__all__ = ["Lake", "Version", "cluster_session", "local_session"]
