"""Settlement reconciliation and payments reporting on Apache Spark."""

from settlebook.config import Settings
from settlebook.reconciliation import Books, Reconciliation, reconcile
from settlebook.session import build_session

__all__ = ["Books", "Reconciliation", "Settings", "build_session", "reconcile"]
