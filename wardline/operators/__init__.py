"""Reusable DataFrame operators: survivorship, sessionisation and data checks."""

from wardline.operators.survivorship import first_by
from wardline.operators.quality import Check, run_checks, failed_checks
from wardline.operators.sessions import sessionize

__all__ = ["Check", "failed_checks", "first_by", "run_checks", "sessionize"]
