"""A streaming source that emits one time range for each poll that is due.

The offset is the epoch second up to which polling is complete. Spark checkpoints it, so after a restart the next
range begins where the last one ended. The source only emits time ranges; the requests for all provinces
are planned and sent by executors.
"""

import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from airledger.workspace import register_module_by_value

register_module_by_value(__name__)

Offset = dict[str, int]
Spans = Iterator[tuple[int, int]]


class PollClock(DataSource):
    """A data source of time ranges aligned to multiples of ``interval`` seconds.

    Other options, also in seconds: ``since``, the start time of a new stream; ``longest_span``, the maximum
    duration that one micro-batch covers; and ``until``, an optional end time.
    """

    @classmethod
    def name(cls) -> str:
        return "poll_clock"

    def schema(self) -> str:
        return "start_epoch bigint, end_epoch bigint"

    def simpleStreamReader(self, schema: StructType) -> SimpleDataSourceStreamReader:
        until = float(self.options.get("until") or "inf")
        return _SpanReader(
            *(
                int(self.options[name])
                for name in ("since", "interval", "longest_span")
            ),
            until
        )


class _SpanReader(SimpleDataSourceStreamReader):
    def __init__(
        self, since: int, interval: int, longest_span: int, until: float
    ) -> None:
        self.since = since - since % interval
        self.interval = interval
        self.longest_span = max(longest_span, interval)
        self.until = until

    def initialOffset(self) -> Offset:
        return {"epoch": self.since}

    def read(self, start: Offset) -> tuple[Spans, Offset]:
        max_epoch = int(
            min(start["epoch"] + self.longest_span, self.until, time.time())
        )
        end = {"epoch": max(start["epoch"], max_epoch - max_epoch % self.interval)}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: Offset, end: Offset) -> Spans:
        return iter(
            [
                (epoch, epoch + self.interval)
                for epoch in range(start["epoch"], end["epoch"], self.interval)
            ]
        )
