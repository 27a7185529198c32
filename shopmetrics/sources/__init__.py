"""Readers for the raw exports and the reference channel list."""

from shopmetrics.sources.channels import build_channels, build_channels_raw
from shopmetrics.sources.raw import RAW_SCHEMAS, RawExports, land_raw_exports, read_raw

__all__ = ["RAW_SCHEMAS", "RawExports", "build_channels", "build_channels_raw", "land_raw_exports", "read_raw"]
