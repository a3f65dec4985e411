"""Event-stream analytics and data integration on PySpark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` and
``sinks`` read and write them, ``streaming`` runs them incrementally, and ``plans`` contains the
end-to-end jobs.
"""

from millrace.session import build_session, configure
from millrace.streaming.job import Job, Workspace

__all__ = ["Job", "Workspace", "build_session", "configure"]
