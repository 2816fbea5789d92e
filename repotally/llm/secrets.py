"""Detect credentials in text, including multi-part credentials.

Strong patterns identify a secret on their own. Weak patterns, such as a username, a host or a
random-looking string, only count when a complementary part of the credential is nearby. Weak
candidates are interval-joined to the other candidates in their scope (a paragraph or a config file
section). Only offsets are shuffled, never the text or the secrets themselves.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from repotally.llm.columns import (
    bind,
    extract_spans,
    gaps_between,
    row_key,
    text_or_empty,
)
from repotally.llm.staging import staged_job, join_findings
from repotally.workspace import materialise

# Maximum distance, in characters, between parts of the same credential.
MAX_PARTNER_DISTANCE = 200


class SecretPattern(NamedTuple):
    """A regex with a single capture group, which ends the match and defines the span.

    Spans under ``shortest`` characters are dropped. A pattern with ``partners`` is weak: its
    matches are reported only near a span of one of those kinds.
    """

    name: str
    pattern: str
    shortest: int = 1
    partners: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_URL_PART = r"""[^\s/:@?#"'<>]"""
_IDENTIFIERS = ("access", "account")
_NAMED_SECRETS = ("assign", "passphrase")

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", r"([0-9a-f]{24,})"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "account",
        rf"(?:(?i:user(?:_?name)?|login|uid|(?:account|client|key|user)[_ ]?id){_ASSIGNMENT}"
        rf"|://(?={_URL_PART}++:{_URL_PART}++@))([\w.@%+-]+)",
        partners=(*_NAMED_SECRETS, "hex", "random"),
    ),
    SecretPattern(
        "passphrase",
        rf"(?:(?i:pass(?:word|wd|phrase)?|pwd|(?:access|private|secret)_?key){_ASSIGNMENT}"
        rf"""|://{_URL_PART}*+:(?={_URL_PART}++@))([^\s"'@,;]+)""",
        shortest=3,
        partners=(*_IDENTIFIERS, "endpoint"),
    ),
    SecretPattern(
        "random",
        r"(?<![\w+/.-])(?=[A-Za-z0-9+/]{20})(?=[A-Za-z+/]*+[0-9])(?=[A-Z0-9+/]*+[a-z])"
        r"(?=[a-z0-9+/]*+[A-Z])([A-Za-z0-9+/]++={0,2})",
        partners=_IDENTIFIERS,
    ),
    SecretPattern(
        "endpoint",
        rf"(?:(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}(?!\w++://)"
        rf"|://(?:{_URL_PART}*+:{_URL_PART}++@)?)([A-Za-z0-9.-]++(?::[0-9]++)?)",
        partners=(*_NAMED_SECRETS, "access"),
    ),
)
SECRET_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A blank line or a section header ends a scope.
_SCOPE_END = SecretPattern("scope", r"(\n(?:[ \t\r]*+(?=\n)|\[[\w .-]++\]))")


def _find_matches(text: Column, kind: SecretPattern) -> Column:
    """Return each match's index, length, span length and end offset from the previous match's end."""

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            index.alias("number"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("match_length"),
            length(match["span"]).alias("length"),
            (length(match["span"]) >= kind.shortest).alias("is_long_enough"),
        )

    def build_match_array(full_matches: Column) -> Column:
        matches = arrays_zip(
            F.slice(split(text, kind.pattern), 1, size(full_matches)),
            full_matches,
            regexp_extract_all(text, lit(kind.pattern), 1),
        ).cast("array<struct<gap: string, whole: string, span: string>>")
        return when(
            size(full_matches) > 0, transform(matches, build_match_struct)
        ).otherwise(array())

    return bind(regexp_extract_all(text, lit(kind.pattern), 0), build_match_array)


def _find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``(row_key, scope, kind, match_start, start, end)`` for strong and weak matches."""
    text = col("text")
    all_matches = bind(
        concat(*[_find_matches(text, kind) for kind in SECRET_PATTERNS]),
        lambda candidates: when(
            size(candidates) > 0, concat(candidates, _find_matches(text, _SCOPE_END))
        ),
    )
    matches = docs.select(row_key(), text_or_empty().alias("text")).select(
        "row_key", inline(all_matches)
    )
    kind_window = Window.partitionBy("row_key", "kind").orderBy("number")
    doc_window = Window.partitionBy("row_key").orderBy("start")
    is_scope_end = col("kind") == _SCOPE_END.name
    return (
        matches.distinct()
        .repartition("row_key")
        .withColumn("end", F.sum("advance").over(kind_window).cast("int"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .filter(col("is_long_enough") & ~is_scope_end)
        .select("row_key", "scope", "kind", "match_start", "start", "end")
    )


def _confirm_weak_spans(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return weak candidates with a partner within ``max_distance`` characters in the same scope.

    Offsets are binned into cells of that length and the cell is part of the join key, which bounds
    the comparisons per candidate regardless of how many candidates a document has.
    """

    def explode_cells(spans: DataFrame, margin: int) -> DataFrame:
        start = col("start") - margin
        end = col("end") + margin
        cells = sequence(floor(start / max_distance), floor(end / max_distance))
        return spans.withColumn("cell", explode(cells))

    weak = explode_cells(
        candidates.filter(col("kind").isin([kind.name for kind in WEAK_PATTERNS])),
        max_distance,
    )
    valid_pairs = [
        f"{kind.name} {partner}" for kind in WEAK_PATTERNS for partner in kind.partners
    ]
    distance = expr("greatest(weak.start - other.end, other.start - weak.end)")
    join_condition = [
        *[
            col(f"weak.{key}") == col(f"other.{key}")
            for key in ("row_key", "scope", "cell")
        ],
        concat_ws(" ", "weak.kind", "other.kind").isin(valid_pairs),
        distance.between(0, max_distance),
    ]
    confirmed = weak.alias("weak").join(
        explode_cells(candidates, 0).alias("other"), join_condition, "left_semi"
    )
    return confirmed.drop("cell")


def _with_spans(
    docs: DataFrame, passthrough_cols: str, max_distance: int, whole_matches: bool
) -> DataFrame:
    """Return each row's ``passthrough_cols`` as the struct ``row``, with its sorted ``spans``."""
    kind_names = lit([kind.name for kind in SECRET_PATTERNS])
    with staged_job(docs.sparkSession) as write_result:
        candidates = materialise(_find_candidate_spans(docs))
        strong = candidates.filter(
            col("kind").isin([kind.name for kind in STRONG_PATTERNS])
        )
        if whole_matches:
            strong = strong.withColumn("start", col("match_start"))
        sort_key = struct(
            "start", array_position(kind_names, col("kind")), "end", "kind"
        )
        spans = transform(
            sort_array(collect_set(sort_key)),
            lambda span: struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")]
            ),
        )
        confirmed = strong.unionByName(_confirm_weak_spans(candidates, max_distance))
        findings = write_result(confirmed.groupBy("row_key").agg(spans.alias("spans")))
    joined = join_findings(docs, findings, [passthrough_cols], size=size("spans"))
    return joined.withColumn("spans", coalesce("spans", array()))


def find_secrets(
    docs: DataFrame,
    max_distance: int = MAX_PARTNER_DISTANCE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array of ``(kind, start, end)`` per ``(doc_id, text)`` row.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of the same kind
    never overlap. Spans are sorted by start, with ties broken by :data:`SECRET_PATTERNS` order.
    Each row is scanned independently, including duplicates and rows with a null id. Null or empty
    text has no spans. Other columns are ignored.

    By default a span covers only the secret. With ``whole_matches``, strong spans cover the full
    regex match, so an assignment starts at its key. The same secrets are found either way.
    """
    return _with_spans(docs, "doc_id", max_distance, whole_matches).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = MAX_PARTNER_DISTANCE
) -> DataFrame:
    """Replace each detected secret with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping or adjacent spans share one mask. Text with no spans, including null, is unchanged.
    """
    text, spans = col("row.text"), col("spans")
    masked = array_join(extract_spans(text, gaps_between(spans, length(text))), mask)
    redacted = when(size(spans) > 0, masked).otherwise(text)
    return (
        _with_spans(docs, "*", max_distance, whole_matches=False)
        .select(col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )
