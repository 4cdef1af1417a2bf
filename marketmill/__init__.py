"""Marketplace analytics on Spark: from raw order feeds to reports, segments and forecasts."""

from marketmill.marketplace import Marketplace
from marketmill.session import build_session

__all__ = ["Marketplace", "build_session"]
