"""Structured Streaming loads fed by the raw exports as they arrive."""

from shopmetrics.streaming.events import stream_campaign_engagement, stream_load_email_events

__all__ = ["stream_campaign_engagement", "stream_load_email_events"]
