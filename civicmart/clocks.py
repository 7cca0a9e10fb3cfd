"""Default timestamps for the named queries.

Job results never depend on the wall clock: every timestamp is passed as an argument, so runs are
reproducible. These defaults correspond to the end of Q1 2026.
"""

from datetime import UTC, datetime

QUARTER_START = datetime(2026, 1, 1, tzinfo=UTC)
QUARTER_END = datetime(2026, 4, 1, tzinfo=UTC)

# The first morning run after quarter end, and its status snapshot.
RUN_CLOCK = datetime(2026, 4, 1, 6, 0, tzinfo=UTC)
SNAPSHOT_CLOCK = datetime(2026, 4, 1, 6, 30, tzinfo=UTC)

# The baseline build that incremental loads and restatements start from.
EARLIER_BUILD_TIME = datetime(2026, 3, 12, tzinfo=UTC)
