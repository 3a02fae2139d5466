"""Count, while streams run, what they drop as late."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.streaming import StreamingQueryListener


class LateDrops(StreamingQueryListener):
    """Late rows dropped so far by each query, keyed by its name, or its id without one.

    Add it with ``spark.streams.addListener``.  Spark combines rows of the same
    group on each task before it looks for late ones.  So an aggregate's number
    is of groups (such as an item's second) per task, never more than of records;
    ``kpi_streams.late_drops`` gives the records, after the fact.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.dropped[progress.name or str(progress.id)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
