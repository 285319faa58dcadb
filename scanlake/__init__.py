"""Security-scan analytics on Spark: from raw scanner files to datasets, reports and alerts."""

from scanlake.mining.full_run import capture_scan_and_mine
from scanlake.mining.job import MiningOptions, MiningRun, mine
from scanlake.session import get_session
from scanlake.sources.lake import Lake

__version__ = "0.1.0"

__all__ = [
    "Lake",
    "MiningOptions",
    "MiningRun",
    "capture_scan_and_mine",
    "get_session",
    "mine",
]
