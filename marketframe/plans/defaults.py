"""Default parameters shared by the predefined queries."""

from datetime import UTC, datetime

DAILY_LIMIT = 35.0
TRADING_WINDOW = 1000

# The initial ingest covers INGEST_START to INGEST_END, both exclusive; refreshes extend to REFRESH_END.
INGEST_START = "2020-01-02"
INGEST_END = "2024-04-15"
REFRESH_END = "2024-05-17"

# Each scheduled refresh reads the lines received before its cutoff. The last two runs have no cutoff.
REFRESH_TIMES = (
    datetime(2024, 4, 15, tzinfo=UTC),
    datetime(2024, 5, 1, tzinfo=UTC),
    None,
    None,
)

LOOKBACK_AS_OF = "2024-02-29"
