"""Redact personal data (PII) and the terms that reveal it, using only built-in Spark functions.

Regexes detect the protected entities: email addresses, IP addresses, card and phone numbers, and
any caller-supplied terms. Masking them is not enough if the surrounding words can re-identify
them. A term ``t`` discloses the fraction ``PMI(c; t) / IC(c)`` of the information content of an
entity ``c``, estimated from their co-occurrence across the corpus (based on Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", JASIST 2016).
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
)

from reviewlake.llm.expressions import (
    let,
    find_matches,
    filter_spans_by_kind,
    apply_edits,
    prefix_scan,
    format_spans,
    text_or_empty,
)
from reviewlake.llm.tables import read_documents, settle, unpack_row, pack_row

TERM, NAMED = "term", "named"

# Terms are generalised to a prefix of this length, like truncating a postal code to its region.
STEM_CHARS = 3

_TERM_CHAR = r"[\p{L}\p{M}\p{N}]"
_STEM_SUFFIX = "…"
_SPAN_ARRAY_TYPE = (
    "array<struct<kind: string, start: int, end: int, replacement: string>>"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


@dataclass(frozen=True)
class Detector:
    """Detects one entity type. ``hint`` is a cheap regex prefilter applied before ``pattern``."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long input.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    Detector(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    Detector(
        "phone",
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
)


def sanitise(
    docs: DataFrame,
    protected_terms: Collection[str] = (),
    max_disclosure: float = 0.9,
    min_contexts: int = 3,
) -> DataFrame:
    """Add ``personal_data`` (all spans detected in ``text``) and the ``sanitised`` text.

    A term reveals an entity if its disclosure score is at least ``max_disclosure`` and they
    co-occur, at any distance, in at least ``min_contexts`` distinct texts (duplicates count once).
    In each document containing the entity, the term is truncated to its stem if the stem scores
    below the threshold, and removed otherwise. Documents without an entity are unchanged.

    Spans are sorted by kind (``DETECTORS`` order, terms last), then by start offset in code points.
    Null or empty texts have no spans and are unchanged. Other columns are not read, so null ids and
    duplicate rows are preserved. Added columns overwrite input columns of the same name.
    """
    detectors = [
        *DETECTORS,
        *([_build_term_detector(protected_terms)] if protected_terms else []),
    ]
    rows = docs.select(pack_row())
    text = text_or_empty("row.text")
    matches_hint = text.rlike("|".join(dict.fromkeys(d.hint for d in detectors)))

    mentions = concat(*(_detect_entities(text, detector) for detector in detectors))
    digest = unhex(sha2(text, 256))
    candidate_docs = settle(
        rows.filter(matches_hint).withColumns(
            {
                "mentions": mentions,
                "digest": digest,
                "row_id": monotonically_increasing_id(),
            }
        )
    )
    revealing_terms = _find_revealing_terms(
        docs, candidate_docs, max_disclosure, min_contexts
    )
    entity_spans = transform("mentions", lambda mention: mention.dropFields("entity"))
    spans = concat(
        entity_spans, _find_term_spans(text, col("replacements"), entity_spans)
    )
    annotated_docs = candidate_docs.join(revealing_terms, "digest", "left").select(
        "row", spans.alias("spans")
    )
    clean_docs = rows.filter(~matches_hint).withColumn(
        "spans", array().cast(_SPAN_ARRAY_TYPE)
    )
    return unpack_row(
        annotated_docs.unionByName(clean_docs),
        personal_data=col("spans"),
        sanitised=apply_edits(col("row.text"), col("spans")),
    )


def _build_term_detector(terms: Collection[str]) -> Detector:
    def escape_regex(term: str) -> str:
        return "".join(
            char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in term
        )

    alternation = "|".join(map(escape_regex, sorted(terms, key=len, reverse=True)))
    pattern = f"(?<!{_TERM_CHAR})(?iu:{alternation})(?!{_TERM_CHAR})"
    return Detector(NAMED, pattern, pattern)


def _detect_entities(text: Column, detector: Detector) -> Column:
    def build_mention(match: Column) -> Column:
        entity = concat_ws(":", lit(detector.kind), detector.identity(match["value"]))
        span = _build_span(detector.kind, match, lit(f"[{detector.kind.upper()}]"))
        return span.withField("entity", entity)

    prefiltered_text = when(text.rlike(detector.hint), text).otherwise("")
    matches = let(
        prefiltered_text, lambda candidate: find_matches(candidate, detector.pattern)
    )
    return transform(
        F.filter(matches, lambda m: detector.is_valid(m["value"])), build_mention
    )


def _build_span(kind: str, match: Column, replacement: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _terms(text: Column) -> Column:
    """Return the distinct lowercase terms in a text."""
    words = array_distinct(regexp_extract_all(text, lit(f"{_TERM_CHAR}+"), 0))
    return array_distinct(transform(words, lambda word: lower(word)))


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_CHARS), lit(_STEM_SUFFIX))


def _with_stems(terms: Column) -> Column:
    return let(
        terms, lambda unstemmed: array_union(unstemmed, transform(unstemmed, _stem))
    )


def _disclosure_score(n_both: Column, n_entity: Column, n_docs: int) -> Column:
    """Return ``PMI / IC`` for a term in ``n_term`` documents, from relative document frequencies."""
    information_content = log(lit(n_docs) / n_entity)
    return try_divide(
        information_content + log(n_both / col("n_term")), information_content
    )


def _find_entity_contexts(
    candidate_docs: DataFrame, n_docs: int, min_contexts: int
) -> DataFrame:
    """Return one row per ``entity`` and distinct text containing it, with the lowest ``row_id``.

    Entities that no term can reveal are excluded: those in too few texts, and those in every
    document, which have zero information content.
    """
    entity = explode(array_distinct("mentions.entity")).alias("entity")
    contexts = settle(
        candidate_docs.select("digest", "row_id", entity)
        .groupBy("digest", "entity")
        .agg(F.min("row_id").alias("row_id"), count("*").alias("n_copies"))
    )
    entity_counts = (
        contexts.groupBy("entity")
        .agg(F.sum("n_copies").alias("n_entity"), count("*").alias("n_texts"))
        .filter((col("n_texts") >= min_contexts) & (col("n_entity") < n_docs))
    )
    return settle(contexts.join(settle(entity_counts.drop("n_texts")), "entity"))


def _build_entity_term_pairs(
    docs: DataFrame,
    candidate_docs: DataFrame,
    n_docs: int,
    max_disclosure: float,
    min_contexts: int,
) -> DataFrame:
    """For each distinct text, pair each ``entity`` with each ``term`` or stem that might reveal it.

    A pair's co-occurrence count is at most the smaller of its two document frequencies. Pairs that
    score below the threshold even at this upper bound are pruned, which never changes the result.
    """

    def may_reveal(n_entity: Column) -> Column:
        return (
            _disclosure_score(least(n_entity, col("n_term")), n_entity, n_docs)
            >= max_disclosure
        )

    def explode_terms(column: str) -> Column:
        return explode(_with_stems(_terms(text_or_empty(column)))).alias("term")

    contexts = _find_entity_contexts(candidate_docs, n_docs, min_contexts)
    max_entity_count = lit(contexts.agg(F.max("n_entity")).first()[0]).cast("long")
    term_counts = (
        docs.select(explode_terms("text"))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    candidate_terms = settle(
        term_counts.filter(
            (col("n_term") >= min_contexts) & may_reveal(max_entity_count)
        )
    )
    texts = candidate_docs.filter(size("mentions") > 0).join(
        contexts, "row_id", "left_semi"
    )
    occurrences = settle(
        texts.select("row_id", explode_terms("row.text")).join(candidate_terms, "term")
    )
    return occurrences.join(contexts, "row_id").filter(may_reveal(col("n_entity")))


def _find_revealing_terms(
    docs: DataFrame, candidate_docs: DataFrame, max_disclosure: float, min_contexts: int
) -> DataFrame:
    """Return a ``replacements`` array for each text with revealing terms, keyed by ``digest``."""
    n_docs = docs.count()
    pairs = _build_entity_term_pairs(
        docs, candidate_docs, n_docs, max_disclosure, min_contexts
    )
    disclosure = _disclosure_score(col("n_both"), col("n_entity"), n_docs)
    unsafe_pairs = settle(
        pairs.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.sum("n_copies").alias("n_both"), count("*").alias("n_texts"))
        .filter((col("n_texts") >= min_contexts) & (disclosure >= max_disclosure))
        .select("entity", "term")
    )
    unsafe_stems = unsafe_pairs.select(
        "entity", col("term").alias("stem"), lit("").alias("removed")
    )
    terms_to_redact = (
        pairs.filter(~col("term").endswith(_STEM_SUFFIX))
        .join(unsafe_pairs, ["entity", "term"], "left_semi")
        .withColumn("stem", _stem(col("term")))
        .join(unsafe_stems, ["entity", "stem"], "left")
    )
    generalised_term = when(length("term") > STEM_CHARS, col("stem")).otherwise("")
    strictest_replacements = terms_to_redact.groupBy("digest", "term").agg(
        F.min(coalesce("removed", generalised_term)).alias("replacement")
    )
    replacement_list = collect_list(struct("term", "replacement")).alias("replacements")
    return settle(strictest_replacements.groupBy("digest").agg(replacement_list))


def _find_term_spans(
    text: Column, replacements: Column, entity_spans: Column
) -> Column:
    def build_spans(lookup: Column) -> Column:
        all_spans = transform(
            find_matches(text, f"{_TERM_CHAR}+"),
            lambda match: _build_span(
                TERM, match, try_element_at(lookup, lower(match["value"]))
            ),
        )
        return _drop_masked_spans(
            F.filter(all_spans, lambda span: span["replacement"].isNotNull()),
            entity_spans,
        )

    term_spans = when(
        replacements.isNotNull(), let(map_from_entries(replacements), build_spans)
    )
    return term_spans.otherwise(array().cast(_SPAN_ARRAY_TYPE))


def _drop_masked_spans(term_spans: Column, entity_spans: Column) -> Column:
    """Drop term spans that are already covered by an entity mask."""

    def filter_uncovered(spans: Column) -> Column:
        entity_ends = transform(
            spans, lambda s: when(s["kind"] != TERM, s["end"]).otherwise(0)
        )
        running_max_end = prefix_scan(entity_ends, greatest)
        return let(
            running_max_end,
            lambda max_end: F.filter(spans, lambda s, i: s["end"] > max_end[i]),
        )

    all_spans = concat(entity_spans, term_spans)
    return let(
        array_sort(all_spans, lambda a, b: (a["start"] - b["start"]).cast("int")),
        filter_uncovered,
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a hash of its entity spans and all ``spans``."""
    spans = col("personal_data")
    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
