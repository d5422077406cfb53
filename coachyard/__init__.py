"""Coach-station analytics and bulk trip processing on Apache Spark."""

from coachyard.session import build_session
from coachyard.sources.station import Station

__all__ = ["Station", "build_session"]
