"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Texts are normalized to templates that replace these values with typed placeholders: "Ann runs 5 km" and "Bo Li runs
twenty-one miles" both become ``<name> runs <number> <unit>``. Templates are joined on hashed token windows
(n-grams), and the placeholder values must then map consistently. Windows of the plain lowercased words
are included in the same join, so copies that differ only in case are also detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.documents import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    restore_input_columns,
    join_annotations,
)
from marketframe.llm.shuffles import reliable_checkpoint
from marketframe.operators.partitioning import broadcast_or_tiled_join, lookup_join

LETTER = r"[\p{L}\p{M}]"
DIGITS = "[0-9](?:[0-9.,]*[0-9])?"

# Matches a number with its separators, a run of letters, or a unit symbol.
TOKEN = f"{LETTER}+|{DIGITS}|[%$€£¥°]"

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million""".split()

# Units of money, length, mass, volume, time, speed and temperature.
UNITS = """% $ € £ ¥ ° percent dollar dollars euro euros cent cents yen
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches foot feet yard yards mile miles mg kg gram grams kilogram kilograms ounce ounces oz lb lbs
    pound pounds ton tons ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit""".split()

# Common sentence openers, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how i if in is it its let of on she so solve suppose that the their then there these they
    this to was we what when where which while who why with you""".split()

# A multi-token name or number maps to one placeholder, so it can match a shorter one.
_NAME_PART = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(SENTENCE_OPENERS)})(?!{LETTER})){LETTER}++"
)
_NUMBER_START = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_WORD = rf"(?={_NUMBER_START})(?:{'|'.join(NUMBER_WORDS)})(?!{LETTER})"
_LONG_NUMBER = rf"(?:{DIGITS}|(?i:{_NUMBER_WORD}))(?: {_NUMBER_WORD}){{1,12}}"
_PLAIN_WORD = rf"[a-z]++{LETTER}*+(?! {_NUMBER_WORD})"
VALUE = rf"{_PLAIN_WORD}|{_LONG_NUMBER}|{_NAME_PART}(?: {_NAME_PART}){{0,3}}|{TOKEN}"


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds: a document must match ``min_words`` of an item's tokens or ``min_share`` of them.

    Matching uses windows of ``window_words`` tokens. Shorter items must match in full, and items
    below ``min_item_words`` are ignored as too generic to indicate contamination.
    """

    window_words: int = 8
    min_words: int = 13
    min_share: float = 0.5
    min_item_words: int = 4


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match details for each input row.

    ``item_ids`` lists the matched items, ``coverage`` is the highest matched fraction of any item, and
    ``reparameterised`` marks a match with different numbers, names or units. Null and empty texts on either side
    never match. Duplicate rows get identical results, and an item with a null id counts but is not listed.
    """
    doc_matches = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.lit(True).alias("contaminated"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    flags = join_annotations(
        with_doc_key(docs).select(*DOC_KEY_COLUMNS, "doc_id"), doc_matches
    ).drop(*DOC_KEY_COLUMNS)
    flags = flags.withColumn("item_ids", F.coalesce("item_ids", F.array()))
    return flags.fillna(
        {"contaminated": False, "coverage": 0.0, "reparameterised": False}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows not flagged by ``flag_contamination``, unchanged. If few are flagged, no text is shuffled."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, config)
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return restore_input_columns(
        lookup_join(
            with_doc_key(docs).drop("text"),
            contaminated_keys,
            DOC_KEY_COLUMNS,
            "left_anti",
        )
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and distinct ``benchmark`` (``item_id``, ``text``) text with sufficient overlap.

    Columns: the document key and ``doc_id``, the ``item_ids`` sharing that text, ``coverage``, ``reparameterised``
    and ``first_word``, the zero-based index of the document's first matching token. For template-only matches, a
    name or number counts as one token regardless of length.
    """
    items = reliable_checkpoint(_distinct_items(benchmark, config))
    lengths = items.selectExpr("explode(array(size(words), size(template))) AS length")
    sizes = lengths.filter(F.col("length") >= config.min_item_words).select(
        _window_size(F.col("length"), config)
    )
    sizes = [size for (size,) in sizes.distinct().collect()] or [config.window_words]
    item_windows = reliable_checkpoint(_item_windows(items, sizes, config))
    # Semi-join on the hashes alone, which can be broadcast for much larger benchmarks. Only hits need the details.
    doc_windows = _explode_windows(with_template(with_doc_key(docs)), sizes)
    doc_windows = doc_windows.selectExpr(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "form",
        "place",
        "window",
        "slice(values, place + 1, size) AS found",
    )
    hits = reliable_checkpoint(
        lookup_join(
            doc_windows,
            item_windows.select("window").distinct(),
            ["window"],
            "left_semi",
        )
    )
    matches = (
        _aggregate_alignments(broadcast_or_tiled_join(hits, item_windows, ["window"]))
        .filter(_has_consistent_bindings(F.col("bindings")))
        .groupBy(*DOC_KEY_COLUMNS, "doc_id", "item", "item_words", "form")
        .agg(
            F.min("first_word").cast("long").alias("first_word"),
            F.size(_collect_array_union("covered")).alias("matched_words"),
            F.bool_or(
                F.exists("bindings", lambda binding: binding.asked != binding.found)
            ).alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
    )
    meets_threshold = (F.col("matched_words") >= config.min_words) | (
        F.col("coverage") >= config.min_share
    )
    # Keep the form (template or plain words) with the higher coverage, preferring plain words on a tie.
    best_form = F.expr(
        "max(struct(coverage, form = 'words' AS is_plain, first_word, reparameterised)) AS best"
    )
    best_matches = (
        matches.filter(meets_threshold)
        .groupBy(*DOC_KEY_COLUMNS, "doc_id", "item")
        .agg(best_form)
        .select(*DOC_KEY_COLUMNS, "doc_id", "item", "best.*")
    )
    with_item_ids = lookup_join(
        best_matches, items.select("item", "item_ids"), ["item"]
    )
    return with_item_ids.select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "item_ids",
        "first_word",
        "coverage",
        "reparameterised",
    )


def with_template(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` and add its ``words``, ``template`` and the template's source ``values``, all lowercased."""

    def to_template_token(raw_value: Column, value: Column) -> Column:
        return (
            F.when(
                ((value >= "0") & (value < ":"))
                | F.substring_index(value, " ", 1).isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(value.isin(UNITS), UNIT)
            .when(
                (raw_value != value)
                & (F.ascii(raw_value) != F.ascii(value))
                & ~value.isin(SENTENCE_OPENERS),
                NAME,
            )
            .otherwise(value)
        )

    return (
        df.withColumn(
            "written",
            F.regexp_extract_all(
                F.replace("text", F.lit("-"), F.lit(" ")), F.lit(VALUE), 0
            ),
        )
        .withColumn("values", F.split(F.lower(F.array_join("written", "\n")), "\n"))
        .withColumn("words", F.split(F.array_join("values", " "), " "))
        .withColumn("template", F.zip_with("written", "values", to_template_token))
        .drop("written")
    )


def _distinct_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    by_text = benchmark.groupBy(F.col("text").cast("string").alias("text"))
    items = with_template(
        by_text.agg(F.collect_set(F.col("item_id").cast("long")).alias("item_ids"))
    )
    items = items.select(
        F.xxhash64("text").alias("item"), "item_ids", "words", "template", "values"
    )
    return items.filter(F.size("words") >= config.min_item_words)


def _window_size(length: Column, config: OverlapConfig) -> Column:
    return F.least(length, F.lit(config.window_words))


def _explode_windows(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode to one row per position (``place``), window ``size`` and ``form``. A text's rows share one word array."""
    variants = [
        (size, form) for size in sorted(sizes) for form in ("template", "words")
    ]
    columns = []
    for index, (size, form) in enumerate(variants):
        window_tokens = [F.get(form, F.col("place") + offset) for offset in range(size)]
        columns += [F.lit(size), F.lit(form), F.xxhash64(F.lit(index), *window_tokens)]
    positions = df.select("*", F.posexplode_outer("words").alias("place", "word"))
    return positions.select(
        "*", F.stack(F.lit(len(variants)), *columns).alias("size", "form", "window")
    )


def _item_windows(
    items: DataFrame, sizes: Sequence[int], config: OverlapConfig
) -> DataFrame:
    """Return one row per window and position in an item. Many items may share a window, e.g. a common instruction."""
    windows = _explode_windows(items, sizes).withColumn(
        "tokens", F.expr("if(form = 'words', words, template)")
    )
    windows = windows.filter(F.col("size") == _window_size(F.size("tokens"), config))
    windows = windows.filter("place + size <= size(tokens)").selectExpr(
        "window",
        "item",
        "size(tokens) AS item_words",
        "place AS item_place",
        "slice(tokens, place + 1, size) AS kind",
        "slice(values, place + 1, size) AS asked",
    )
    # Drop windows that are over two-thirds placeholders: they would match any numeric table or list of names.
    return windows.filter(
        3 * F.size(F.filter("kind", _is_placeholder)) <= 2 * F.size("kind")
    )


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """Collect the ``covered`` item positions and placeholder ``bindings`` for each item-to-document alignment."""
    hits = hits.select(
        *DOC_KEY_COLUMNS,
        *("doc_id", "item", "item_words", "form", "place"),
        (F.col("place") - F.col("item_place")).alias("shift"),
        F.sequence("item_place", F.col("item_place") + F.size("kind") - 1).alias(
            "covered"
        ),
        F.filter(
            F.arrays_zip("kind", "asked", "found"),
            lambda binding: _is_placeholder(binding.kind),
        ).alias("bindings"),
    )
    return hits.groupBy(
        *DOC_KEY_COLUMNS, "doc_id", "item", "item_words", "form", "shift"
    ).agg(
        F.min("place").alias("first_word"),
        _collect_array_union("covered").alias("covered"),
        _collect_array_union("bindings").alias("bindings"),
    )


def _has_consistent_bindings(bindings: Column) -> Column:
    """Check that each item value maps to a single document value and that distinct names remain distinct."""
    name_bindings = F.filter(bindings, lambda binding: binding.kind == NAME)
    item_values = F.array_distinct(F.transform(bindings, lambda binding: binding.asked))
    doc_names = F.array_distinct(
        F.transform(name_bindings, lambda binding: binding.found)
    )
    return (F.size(item_values) == F.size(bindings)) & (
        F.size(doc_names) == F.size(name_bindings)
    )


def _is_placeholder(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _collect_array_union(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_column)))
