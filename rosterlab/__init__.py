"""Fantasy football player valuation, boom models and live draft boards on Apache Spark."""

from rosterlab.session import build_session
from rosterlab.settings import Settings

__all__ = ["Settings", "build_session"]
