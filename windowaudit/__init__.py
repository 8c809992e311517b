"""Event-time window counting and completeness auditing for keyed tables and streams.

The library checks whether every key delivered the expected number of events in every window, and helps diagnose
any discrepancies.
"""

from windowaudit.rules import AuditRules
from windowaudit.session import build_session

__all__ = ["AuditRules", "build_session"]
