"""Rule-based quality filtering: remove non-prose lines, then check how much text was lost.

All rules are row-level expressions, so the job is a scan with no shuffle and cannot be skewed by a
large source or group of duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from repotally.llm.columns import (
    WORD_PATTERN,
    bind,
    prevent_inlining,
    select_id_and_text,
    text_or_empty,
    split_words,
)

# Common website boilerplate, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|>»·›•]"
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
_PUNCTUATION_RUN = r"[#*$%&<>!?~^=][#*$%&<>!?~^=]+"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line is navigation or noise if it has two or more menu separators or punctuation runs, and at
    least one per ``chars_per_mark`` characters. Boilerplate matching applies to lines of up to
    ``notice_chars`` characters, and deduplication to lines of at least ``repeated_line_chars``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50
    chars_per_mark: int = 30
    notice_chars: int = 200
    repeated_line_chars: int = 20
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def line_rejection_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line fails (navigation, punctuation or boilerplate), or null."""
    line_length = length(line)

    def is_dense(pattern: str) -> Column:
        min_matches = greatest(lit(2), line_length / rules.chars_per_mark)
        return regexp_count(line, lit(pattern)) >= min_matches

    def has_boilerplate(lowercase_line: Column) -> Column:
        phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
        return exists(phrases, lambda phrase: lowercase_line.contains(phrase))

    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_dense(_MENU_SEPARATOR), "navigation")
        .when(~line.rlike(_SENTENCE_END) | is_dense(_PUNCTUATION_RUN), "punctuation")
        .when(
            (line_length <= rules.notice_chars) & bind(lower(line), has_boilerplate),
            "boilerplate",
        )
    )


def _filter_lines(lines: Column, rules: QualityRules) -> Column:
    """Drop lines that fail a rule and deduplicate long lines."""

    def to_dedup_key(line: Column, index: Column) -> Column:
        is_short = length(line) < rules.repeated_line_chars
        return when(is_short, concat_ws("\n", line, index)).otherwise(line)

    valid_lines = F.filter(
        lines, lambda line: line_rejection_reason(line, rules).isNull()
    )
    distinct_lines = array_distinct(transform(valid_lines, to_dedup_key))
    return transform(distinct_lines, lambda line: substring_index(line, "\n", 1))


def _filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``. Sorting the items must also sort their keys."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(get(sorted_items, index - 1)))
            | (key(item) == key(get(sorted_items, index + 1))),
        )

    return bind(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted as packed integers, with the hash in the high bits and the position in
    the low bits. Only those with a duplicate hash are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def encode_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32) + start

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    codes = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = transform(
        _filter_repeated(codes, lambda code: shiftright(code, 32)), decode_trigram
    )
    starts = _filter_repeated(candidates, lambda candidate: candidate["words"])["start"]
    covered_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    """Return a struct of quality metrics for the original text, plus ``clean_text``."""

    def build_metrics(words: Column, lines: Column) -> Column:
        nonblank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": bind(
                nonblank_lines, lambda x: size(x) - size(array_distinct(x))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_chars": length(text),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
            concat_ws("\n", _filter_lines(lines, rules)).alias("clean_text"),
        )

    raw_lines = split(text, "\n")
    return bind(
        split_words(text),
        lambda words: bind(raw_lines, lambda lines: build_metrics(words, lines)),
    )


def _evaluate_rules(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    word_count = metrics["n_words"]
    char_count = metrics["n_chars"]
    lost_chars = char_count - length(metrics["clean_text"])
    base_failed = (word_count < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * word_count
    )
    is_valid = ~base_failed & (100 * lost_chars <= rules.max_lost_percent * char_count)
    return {"lost_chars": lost_chars, "base_failed": base_failed, "kept": is_valid}


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, cleaned text and rule results for every ``(doc_id, text)`` row.

    Returns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``n_chars`` for the original text; ``clean_text`` and ``lost_chars``; ``base_failed`` if the text
    is too short or too repetitive; and ``kept`` if it is neither and lost at most ``max_lost_percent``.

    Rows are evaluated independently, so duplicate rows and null or duplicate IDs each get a result.
    Null text is treated as empty and fails the length check. Other columns are ignored.
    """
    metrics = prevent_inlining(_compute_metrics(col("text"), rules)).alias("measures")
    rule_results = _evaluate_rules(col("measures"), rules)
    return (
        select_id_and_text(docs)
        .select("doc_id", metrics)
        .select(
            "doc_id",
            "measures.*",
            *[value.alias(name) for name, value in rule_results.items()],
        )
    )


def clean_and_filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all columns and cleaned text."""
    metrics = col("measures")
    return (
        docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
        .select(
            "row",
            prevent_inlining(_compute_metrics(col("text"), rules)).alias("measures"),
        )
        .filter(_evaluate_rules(metrics, rules)["kept"])
        .select(col("row").withField("text", metrics["clean_text"]).alias("row"))
        .select("row.*")
    )
