"""Registry of streaming jobs by name, with their input and output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from steelyard.sinks.folder import FolderTarget
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import CARCASSES, WEIGHINGS, Table
from steelyard.streaming import dashboards, ingest, monitors


@dataclass(frozen=True)
class Stream:
    reads: Table
    job: Callable[[DataFrame, FolderTarget, str | None], StreamingQuery]
    keeps: Table

    def start(
        self,
        source: FolderSource,
        target: FolderTarget,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on the files in `source`."""
        return self.job(source.stream(self.reads, files_per_batch), target, every)

    def drain(
        self,
        source: FolderSource,
        target: FolderTarget,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Process all available files, then stop and return the output table."""
        self.start(source, target, files_per_batch=files_per_batch).awaitTermination()
        return target.table(self.keeps).read()


STREAMS = {
    "history": Stream(WEIGHINGS, ingest.keep_history, WEIGHINGS),
    "mode_share": Stream(
        WEIGHINGS, dashboards.keep_mode_share, dashboards.LIVE_MODE_SHARE
    ),
    "tare_sample": Stream(
        WEIGHINGS, dashboards.keep_tare_sample, dashboards.LIVE_TARE_SAMPLE
    ),
    "agreement": Stream(
        WEIGHINGS, dashboards.keep_agreement, dashboards.LIVE_AGREEMENT
    ),
    "code_missing": Stream(
        CARCASSES, dashboards.keep_code_missing_rate, dashboards.LIVE_CODE_MISSING
    ),
    "unpartnered": Stream(
        WEIGHINGS, monitors.keep_unpartnered_alerts, monitors.UNMATCHED_WEIGHINGS
    ),
    "activity": Stream(
        WEIGHINGS, monitors.keep_activity_sessions, monitors.ACTIVITY_SESSIONS
    ),
    "status": Stream(WEIGHINGS, monitors.keep_scale_status, monitors.SCALE_STATUS),
}
