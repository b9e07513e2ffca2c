"""Leaked credential detection using only Spark built-in functions.

Matches from *strong* detectors are always reported. *Weak* matches, such as short passwords,
usernames or hosts, are too common to report alone. They need a complementary match nearby in the
same scope: a secret needs an identifier or an endpoint, and vice versa.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tabwright.llm.corpus import select_texts
from tabwright.runtime import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A detection rule based on the leftmost non-overlapping matches of a Java regex.

    A match is valid if its capture ``group`` has at least ``shortest`` characters.
    The pattern must not match the empty string.
    """

    kind: str
    role: str
    pattern: str
    shortest: int = 1
    group: int = 0
    weak: bool = False


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}({VALUE_CHAR_PATTERN}+)",
        12,
        2,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]+", 18),
    Detector("hex", SECRET, "[0-9a-f]{16,}"),
)

SHORT_PASSWORD_PATTERN = rf"""(?i)(?:passw(?:or)?d{ASSIGNMENT_PATTERN}(?!{VALUE_CHAR_PATTERN}{{12}})|pwd{ASSIGNMENT_PATTERN})[^\s"',;]{{4,}}"""
# A 40-character mixed-case Base64 key, as issued by cloud providers.
BARE_KEY_PATTERN = "(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ACCOUNT_PATTERN = rf"(?i)(?:user(?:_?name)?|login|(?:client|account|app)_?id){ASSIGNMENT_PATTERN}[\w.@-]{{3,}}"
ADDRESS_PATTERN = (
    rf"(?i)(?:(?:https?|s?ftp|ssh|amqps?|redis|mongodb|mysql|postgres(?:ql)?)://|(?:host|server){ASSIGNMENT_PATTERN})"
    r"\w[\w.-]*\w(?::\d{2,5})?"
)
WEAK_DETECTORS = (
    Detector("password", SECRET, SHORT_PASSWORD_PATTERN, weak=True),
    Detector("key", SECRET, BARE_KEY_PATTERN, weak=True),
    Detector("account", IDENTIFIER, ACCOUNT_PATTERN, weak=True),
    Detector("endpoint", ENDPOINT, ADDRESS_PATTERN, weak=True),
)

# A blank line or a config section header starts a new scope.
SCOPE_BREAK_DETECTOR = Detector("break", "break", r"\n[\x20\t\r]*[\n\[]", weak=True)

MATCH_ARRAY_TYPE = "array<struct<rank: int, step: int, length: int, counts: boolean>>"


def find_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = STRONG_DETECTORS + WEAK_DETECTORS,
    max_distance: int = 200,
) -> DataFrame:
    """Return ``doc_id, spans`` for every row, where a span is ``kind, role, start, end, linked``.

    A span covers the full match, using zero-based, end-exclusive code point offsets. Spans are sorted
    by start, then by detector order. ``linked`` is true if the same scope contains a complementary
    match at most ``max_distance`` code points away.

    Null or empty text has no spans. Rows are scanned independently, even with null or duplicate
    ids. Other columns are ignored, and empty input produces empty output.
    """
    all_detectors = [*detectors, SCOPE_BREAK_DETECTOR]
    scanned = materialize(
        _scan_texts(select_texts(docs), all_detectors).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    candidates = materialize(_locate(scanned, all_detectors))
    reported = _link_nearby_spans(candidates, max_distance).filter(
        col("linked") | ~col("weak")
    )
    span = struct("kind", "role", "start", "end", "linked").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "rank", span)))["span"]
    spans = reported.groupBy("row").agg(sorted_spans.alias("spans"))
    joined = scanned.select("row", "doc_id").join(spans, "row", "left")
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def _scan_texts(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return ``doc_id, pieces`` with each match's length and end offset, delta-encoded per detector."""

    def extract_matches(detector: Detector) -> Column:
        return regexp_extract_all("text", lit(detector.pattern), 0)

    def encode_matches(rank: int, detector: Detector) -> Column:
        def encode_match(match: Column, gap: Column) -> Column:
            captured = (
                regexp_extract(match, detector.pattern, detector.group)
                if detector.group
                else match
            )
            is_valid = length(captured) >= detector.shortest
            return struct(
                lit(rank), length(gap) + length(match), length(match), is_valid
            )

        matches = col(f"matches_{rank}")
        gaps = F.slice(split("text", detector.pattern), 1, array_size(matches))
        encoded = zip_with(matches, gaps, encode_match).cast(MATCH_ARRAY_TYPE)
        return when(array_size(matches) > 0, encoded).otherwise(array())

    detectors_by_col = {
        f"matches_{rank}": detector for rank, detector in enumerate(detectors)
    }
    primary_cols = {
        name: extract_matches(d)
        for name, d in detectors_by_col.items()
        if d.role == SECRET or not d.weak
    }
    # The remaining detectors only matter when a secret is present, so most texts skip them.
    secret_count = sum(
        (size(name) for name, d in detectors_by_col.items() if d.role == SECRET), lit(0)
    )
    secondary_cols = {
        name: when(secret_count > 0, extract_matches(d))
        for name, d in detectors_by_col.items()
        if name not in primary_cols
    }
    matched = texts.withColumns(primary_cols).withColumns(secondary_cols)
    all_matches = concat(
        *(encode_matches(rank, detector) for rank, detector in enumerate(detectors))
    )
    return matched.select("doc_id", all_matches.alias("pieces"))


def _locate(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per valid match, with its offsets and scope. Window partitions never exceed one text."""
    matches = (
        scanned.select("row", posexplode("pieces"))
        .select("row", "pos", "col.*")
        .repartition("row")
    )
    end = F.sum("step").over(Window.partitionBy("row", "rank").orderBy("pos"))
    detector_cols = {
        name: lit([getattr(detector, name) for detector in detectors])[col("rank")]
        for name in ("kind", "role", "weak")
    }
    spans = matches.withColumns(
        {"start": end - col("length"), "end": end, **detector_cols}
    )
    is_break = col("role") == SCOPE_BREAK_DETECTOR.role
    scoped = spans.withColumn(
        "scope", count_if(is_break).over(Window.partitionBy("row").orderBy("start"))
    )
    return scoped.filter(col("counts") & ~is_break).select(
        "row", "scope", "rank", "start", "end", *detector_cols
    )


def _link_nearby_spans(spans: DataFrame, max_distance: int) -> DataFrame:
    """Add ``linked`` using a binned range join, so each span is only compared with those in nearby bins."""

    def explode_bins(margin: int) -> DataFrame:
        lower = col("start") - margin
        upper = col("end") + margin
        bins = sequence(
            floor(lower / (max_distance + 1)), floor(upper / (max_distance + 1))
        )
        return spans.withColumn("stretch", explode(bins))

    left = explode_bins(max_distance).alias("part")
    right = explode_bins(0).alias("other")
    join_conditions = [
        *(
            col(f"part.{name}") == col(f"other.{name}")
            for name in ("row", "scope", "stretch")
        ),
        (col("part.role") == SECRET) == (col("other.role") != SECRET),
        col("other.start") <= col("part.end") + max_distance,
        col("part.start") <= col("other.end") + max_distance,
    ]
    span_key = ["row", "rank", "start"]
    linked = (
        left.join(right, join_conditions, "left_semi")
        .select(*span_key, lit(True).alias("linked"))
        .distinct()
    )
    return spans.join(linked, span_key, "left").fillna({"linked": False})
