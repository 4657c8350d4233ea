"""Supervision of streaming queries that succeed or fail as a group."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.2


class StreamFailedError(RuntimeError):
    """One query in a group failed, and the others were stopped."""


def run_streaming_queries(
    query_starters: Mapping[str, Callable[[], StreamingQuery]],
) -> None:
    """Start the named queries and block until all have terminated.

    If a query fails or cannot start, or the wait is interrupted, the remaining queries are stopped
    so that related outputs do not silently get out of sync.
    """
    with ExitStack() as stack:
        active_queries = {}
        for name, start_query in query_starters.items():
            active_queries[name] = start_query()
            stack.callback(active_queries[name].stop)
        while active_queries:
            for name, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(_POLL_SECONDS):
                        del active_queries[name]
                except StreamingQueryException as error:
                    raise StreamFailedError(
                        f"Output {name!r} failed; stopping all outputs"
                    ) from error
