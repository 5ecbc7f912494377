"""Continuous ingestion of delivered files."""

from strata.streaming.landing import BuyingSessionStream, SalesLandingStream

__all__ = ["BuyingSessionStream", "SalesLandingStream"]
