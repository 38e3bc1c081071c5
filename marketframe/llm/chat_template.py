"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.documents import non_null_text


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders a turn as ``opening``, role, colon, newline, text, ``closing``, newline.

    Text is escaped by doubling each backslash and inserting one after the first character of either delimiter:
    ``</turn>`` becomes ``<\/turn>``. This prevents text from opening or closing a turn. Roles are URL-encoded.
    """

    opening: str = "### "
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(delimiter) < 2 or "\\" in delimiter
            for delimiter in (self.opening, self.closing)
        ):
            raise ValueError(
                "a control string needs two characters or more and no backslash"
            )
        if any(
            self.closing.startswith(self.closing[offset:])
            for offset in range(1, len(self.closing))
        ):
            raise ValueError("the closing string must not end the way it starts")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), F.url_encode(role), F.lit(":\n"))

    def escape(self, text: Column) -> Column:
        delimiters = "|".join(map(_quote_regex, (self.opening, self.closing)))
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")),
            f"(?s)(?={delimiters})(.)",
            r"$1\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

        def parse_turn(segment: Column) -> Column:
            fields = F.split(F.substr(segment, F.lit(len(self.opening) + 1)), ":\n", 2)
            return F.struct(
                F.url_decode(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(f"{self.closing}\n")), ""),
            parse_turn,
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss mask spans, concatenated without a separator."""
        texts = F.transform(
            spans,
            lambda span: self.unescape(
                F.substr(formatted, span.start + 1, span.n_chars)
            ),
        )
        return F.array_join(texts, "")


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) as ``formatted`` text with its ``loss_spans``.

    Each span holds the zero-based ``start`` and ``n_chars``, in code points, of one text from a trained role.
    To bound row size, a conversation is split into a new ``part`` every ``turns_per_part`` turn
    numbers. Concatenating the parts in order gives the full text; ``is_whole`` marks rows that
    hold an entire conversation.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as duplicate turns. Rows with a null id form one conversation.
    """
    last_part = 2**63 - 1
    keyed_turns = turns.select(
        "conv_id",
        F.coalesce(
            F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("none")
        ).alias("chat"),
        F.coalesce(F.expr(f"turn div {int(turns_per_part)}"), F.lit(last_part)).alias(
            "part"
        ),
        "turn",
        non_null_text("role").alias("role"),
        non_null_text("text").alias("text"),
    )
    escaped_columns = {
        "header": template.header(F.col("role")),
        "body": template.escape(F.col("text")),
    }
    rendered = keyed_turns.repartition("chat", "part").withColumns(escaped_columns)
    rendered = rendered.withColumn(
        "segment", F.concat("header", "body", F.lit(f"{template.closing}\n"))
    )
    turn_window = Window.partitionBy("chat", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    end_offset = F.sum(F.length("segment")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "start", (end_offset - F.length("segment") + F.length("header")).cast("int")
    )
    span = F.when(
        F.col("role").isin(*template.trained_roles),
        F.struct("start", F.length("body").alias("n_chars")),
    )
    parts = with_offsets.groupBy("chat", "part", "conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "segment"))).segment, ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
    # With a literal 0 instead of `part - part`, Spark would drop `part` from the join keys and reshuffle the text.
    multipart_chats = (
        keyed_turns.filter("part != 0")
        .selectExpr("chat", "part - part AS part", "true AS continued")
        .distinct()
    )
    return parts.join(
        multipart_chats.hint("shuffle_hash"), ["chat", "part"], "left"
    ).selectExpr(
        "conv_id",
        "part",
        "part = 0 AND continued IS NULL AS is_whole",
        "formatted",
        "loss_spans",
    )


def compute_chat_checksums(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and compute audit checksums for each conversation.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns; ``loss_sha256``
    hashes the ``loss_chars`` characters in the loss mask. Single-part conversations are hashed before the
    shuffle. Partial SHA-256 digests cannot be merged, so multi-part conversations are each collected in one task.
    """

    def hash_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    def aggregate_checksum(name: str) -> Column:
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name))).getField(name), ""
        )
        return F.when(F.col("is_whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    parsed = formatted.withColumn("turns", template.parse(F.col("formatted")))
    parsed = parsed.withColumn(
        "masked", template.masked_text(F.col("formatted"), F.col("loss_spans"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parts = parsed.select(
        *("conv_id", "part", "is_whole"),
        F.size("turns").alias("n_turns"),
        hash_if_whole(F.array_join(lines, "")).alias("transcript"),
        F.length("masked").alias("loss_chars"),
        hash_if_whole(F.col("masked")).alias("masked"),
        F.length("formatted").alias("formatted_chars"),
    )
    return (
        parts.groupBy("conv_id", "is_whole")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            aggregate_checksum("transcript").alias("turns_sha256"),
            F.sum("loss_chars").alias("loss_chars"),
            aggregate_checksum("masked").alias("loss_sha256"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
        .drop("is_whole")
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
