"""Vendor feed operators. Lines are keyed by ``fetch_id`` and ``line_no`` and may be delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.prices import all_finite
from marketframe.functions.text import first_field
from marketframe.operators.partitioning import (
    compute_key_stats,
    get_latest_per_step,
    lookup_join,
    partition_by_range,
)
from marketframe.operators.quotes import (
    has_vendor_layout,
    is_quote,
    parse_lines,
    parse_vendor_quotes,
)

QUOTE_KEY = ("symbol", "trade_date")


def get_latest_fetch_ids(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the highest ``fetch_id`` for each listed ``symbol`` in the feed."""
    latest_fetches = feed.groupBy("symbol").agg(F.max("fetch_id").alias("fetch_id"))
    return latest_fetches.join(listings.select("symbol").distinct(), "symbol")


def get_latest_responses(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each listed symbol's latest response, unvalidated, as ``symbol``, ``line_no`` and ``line``.

    Redelivered lines are retained here and deduplicated when the responses are landed.
    """
    lines = feed.select("symbol", "fetch_id", "line_no", "line")
    return lookup_join(
        lines, get_latest_fetch_ids(feed, listings), ["symbol", "fetch_id"], "left_semi"
    ).drop("fetch_id")


def rejection_reason() -> Column:
    """Return the first matching rejection reason for a parsed vendor line, or null for valid quotes and headers."""
    return (
        F.when(F.expr("field_count = 0"), "blank")
        .when(~has_vendor_layout(), "field_count")
        .when(F.col("is_header"), None)
        .when(F.expr("trade_date IS NULL"), "bad_date")
        .when(~all_finite("open_price", "adj_close"), "bad_number")
    )


def get_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the distinct lines that are neither valid quotes nor headers, with their rejection reason."""
    return (
        parse_lines(feed)
        .withColumn("reason", rejection_reason())
        .filter("reason IS NOT NULL")
        .selectExpr(
            "fetch_id",
            "int(line_no) AS line_no",
            "symbol",
            "reason",
            "field_count",
            "line",
        )
        .distinct()
    )


def audit_fetches(fetch_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile each request with the lines received and classify the outcome."""
    response_stats = (
        parse_lines(feed)
        .select(
            "fetch_id",
            "line_no",
            is_quote().alias("is_quote"),
            F.expr("octet_length(line) + 1 AS bytes"),
        )
        .distinct()
        .groupBy("fetch_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(is_quote) AS quote_count"),
            F.expr("sum(bytes) AS bytes"),
        )
    )
    return (
        fetch_log.join(response_stats, "fetch_id", "left")
        .fillna(0, ["line_count", "quote_count", "bytes"])
        .selectExpr(
            "fetch_id",
            "symbol",
            "line_count",
            "quote_count",
            "content_length - bytes AS missing_bytes",
            """CASE WHEN failure IS NOT NULL THEN 'failed'
                    WHEN line_count = 0 THEN 'empty'
                    WHEN quote_count = 0 THEN 'no_quotes'
                    WHEN content_length > bytes THEN 'incomplete'
                    ELSE 'ok' END AS outcome""",
        )
    )


def quote_revisions(feed: DataFrame) -> DataFrame:
    """Build each quote's version history (SCD Type 2), with validity ranges expressed as fetch IDs.

    A new version starts whenever a price differs from the previous response for that symbol and date.
    """
    quotes = parse_vendor_quotes(feed).select(
        *QUOTE_KEY, "fetch_id", "line_no", "open_price", "adj_close"
    )
    key_stats = compute_key_stats(feed, "symbol", first_field("line"))
    observations = get_latest_per_step(
        quotes, QUOTE_KEY, "fetch_id", ["line_no"], key_stats
    )
    if not key_stats.hot:
        return _versions(observations, QUOTE_KEY)
    return _merge_version_slices(
        _versions(
            partition_by_range(observations, *QUOTE_KEY, "fetch_id"),
            [*QUOTE_KEY, "_slice"],
        )
    )


def get_quotes_as_of(revisions: DataFrame, fetch_id: int) -> DataFrame:
    """Return a point-in-time snapshot as of ``fetch_id`` (inclusive), for backtesting without look-ahead bias."""
    is_effective = (F.col("from_fetch_id") <= fetch_id) & F.coalesce(
        F.col("to_fetch_id") > fetch_id, F.lit(True)
    )
    return revisions.filter(is_effective).select(
        "trade_date", "symbol", "open_price", "adj_close"
    )


def _versions(observations: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Collapse each key's consecutive observations with identical prices into versions."""
    window_spec = f"PARTITION BY {', '.join(key_cols)} ORDER BY fetch_id"
    is_unchanged = " AND ".join(
        f"{name} <=> lag({name}) OVER ({window_spec})"
        for name in ("open_price", "adj_close")
    )
    flagged = observations.selectExpr(
        "*",
        f"{is_unchanged} AS unchanged",
        f"row_number() OVER ({window_spec}) AS place",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS places",
    )
    return flagged.filter("NOT unchanged").selectExpr(
        *key_cols,
        f"row_number() OVER ({window_spec}) AS version_no",
        "open_price",
        "adj_close",
        "fetch_id AS from_fetch_id",
        f"lead(fetch_id) OVER ({window_spec}) AS to_fetch_id",
        f"coalesce(lead(place) OVER ({window_spec}), places + 1) - place AS sightings",
    )


def _merge_version_slices(partial_versions: DataFrame) -> DataFrame:
    """Renumber versions consecutively across range partitions, merging those that span a partition boundary."""
    window_spec = "(PARTITION BY symbol, trade_date ORDER BY _slice)"
    prices_expr = "struct(open_price, adj_close)"
    slice_offsets = (
        partial_versions.groupBy(*QUOTE_KEY, "_slice")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("min(from_fetch_id) AS first_fetch"),
            F.expr(f"min_by({prices_expr}, version_no) AS first_prices"),
            F.expr(f"max_by({prices_expr}, version_no) AS last_prices"),
        )
        .selectExpr(
            "*",
            f"int(first_prices <=> lag(last_prices) OVER {window_spec}) AS continued",
        )
        .selectExpr(
            *QUOTE_KEY,
            "_slice",
            f"sum(versions - continued) OVER {window_spec} - versions AS shift",
            f"lead(first_fetch) OVER {window_spec} AS next_fetch",
        )
    )
    return (
        partial_versions.join(slice_offsets, [*QUOTE_KEY, "_slice"])
        .groupBy(*QUOTE_KEY, F.expr("int(version_no + shift) AS version_no"))
        .agg(
            F.expr("min_by(open_price, from_fetch_id) AS open_price"),
            F.expr("min_by(adj_close, from_fetch_id) AS adj_close"),
            F.expr("min(from_fetch_id) AS from_fetch_id"),
            F.expr(
                "max_by(coalesce(to_fetch_id, next_fetch), from_fetch_id) AS to_fetch_id"
            ),
            F.expr("sum(sightings) AS sightings"),
        )
    )
