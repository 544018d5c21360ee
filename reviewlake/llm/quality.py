"""Text quality filtering with threshold rules compiled into a single Spark projection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reviewlake.llm.expressions import WORD_PATTERN, let, text_or_empty, split_words
from reviewlake.llm.tables import read_documents, unpack_row, expand_struct, pack_row

REPEAT_WINDOW = 5

# Common English, French, German and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric, applied to texts with at least ``from_words`` words."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")
    from_words: int = 0


BASE_RULES = (Rule("n_words", minimum=10), Rule("repeat_word_ratio", maximum=0.2))

DEFAULT_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", minimum=3, maximum=12, from_words=20),
    Rule("symbol_ratio", maximum=0.1),
    Rule("non_letter_ratio", maximum=0.5),
    Rule("capital_ratio", maximum=0.5),
    Rule("stop_word_ratio", minimum=0.02, from_words=50),
    Rule("blocked_word_ratio", maximum=0.002),
    Rule("doubled_word_ratio", maximum=0.4),
    Rule("duplicate_line_ratio", maximum=0.4),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.3, from_words=50),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "blocked_word_ratio": ("n_blocked_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    blocked_words: Collection[str] = (),
) -> DataFrame:
    """Add count columns for ``text``, a ``failed`` array of failing metrics, and a ``kept`` flag.

    A rule may reference any count or any key of ``RATIOS``. No shuffle or UDF is needed.
    Each row is evaluated independently and in full, so duplicates and null ids are preserved and
    empty input gives empty output. Null text is treated as empty, 0/0 ratios are 0, and thresholds
    are inclusive. Added columns replace input columns of the same name.
    """

    def evaluate(words: Column, lines: Column) -> Column:
        counts = _compute_text_counts(text, words, lines, stop_words, blocked_words)
        unknown = {rule.measure for rule in rules} - counts.keys() - RATIOS.keys()
        if unknown:
            raise ValueError(f"Unknown measures: {', '.join(sorted(unknown))}")
        metrics = struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        return let(metrics, lambda values: _with_rule_results(values, rules))

    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return expand_struct(
        docs, let(split_words(text), lambda w: let(lines, lambda ls: evaluate(w, ls)))
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the unmodified rows that pass ``apply_rules`` with the given options."""
    evaluated_df = apply_rules(docs.select(pack_row(), "text"), **options)
    return unpack_row(evaluated_df.filter("kept"))


def _compute_text_counts(
    text: Column,
    words: Column,
    lines: Column,
    stop_words: Collection[str],
    blocked_words: Collection[str],
) -> dict[str, Column]:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": _count_listed_words(words, stop_words),
        "n_blocked_words": _count_listed_words(words, blocked_words),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣▪]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+$"),
    }


def _count_listed_words(words: Column, word_list: Collection[str]) -> Column:
    """Count words in ``word_list``, including uppercase, capitalised and punctuated variants."""
    cases = {
        form for word in word_list for form in (word, word.capitalize(), word.upper())
    }
    variants = sorted(
        form + suffix for form in cases for suffix in ("", ".", ",", "!", "?")
    )
    return (
        size(F.filter(words, lambda word: word.isin(variants))) if variants else lit(0)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams (``REPEAT_WINDOW`` words) that occur more than once.

    Only n-grams with matching fingerprints are compared as strings. To avoid double-counting
    overlaps, each duplicate contributes the distance to the next one, capped at its length.
    """

    def build_ngram(start: Column) -> Column:
        return _window(concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)), start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_repeats(fingerprints: Column) -> Column:
        candidate_starts = _find_duplicate_window_starts(
            transform(fingerprints, _window)
        )
        duplicate_starts = _find_duplicate_window_starts(
            transform(candidate_starts, build_ngram)
        )
        all_distinct = size(array_distinct(fingerprints)) == size(fingerprints)
        return when(all_distinct, 0).otherwise(
            let(duplicate_starts, count_covered_words)
        )

    return when(
        size(words) > REPEAT_WINDOW, let(_fingerprints(words), count_repeats)
    ).otherwise(0)


def _fingerprints(words: Column) -> Column:
    """Hash each n-gram, doubling the words covered at each step up to ``REPEAT_WINDOW``."""

    def combine_hashes(hashes: Column, offset: Column) -> Column:
        n_windows = size(hashes) - offset
        left = F.slice(hashes, 1, n_windows)
        right = F.slice(hashes, offset + 1, n_windows)
        return zip_with(
            left, right, lambda a, b: shiftleft(a, 1).bitwiseXOR(xxhash64(b))
        )

    widths = [1 << step for step in range((REPEAT_WINDOW - 1).bit_length())]
    offsets = lit([min(width, REPEAT_WINDOW - width) for width in widths])
    return aggregate(
        offsets, transform(words, lambda word: xxhash64(word)), combine_hashes
    )


def _window(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the ascending start offsets of windows with duplicate keys, found by sorting."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = get(sorted_windows, i - 1)
            following = get(sorted_windows, i + 1)
            return window["key"].isin(previous["key"], following["key"])

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    return let(sort_array(windows), get_duplicate_starts)


def _with_rule_results(counts: Column, rules: Sequence[Rule]) -> Column:
    def get_metric(name: str) -> Column:
        if name not in RATIOS:
            return counts[name]
        numerator, denominator = RATIOS[name]
        return counts[numerator] / greatest(counts[denominator], lit(1))

    def get_violation(rule: Rule) -> Column:
        in_range = get_metric(rule.measure).between(rule.minimum, rule.maximum)
        return when((counts["n_words"] >= rule.from_words) & ~in_range, rule.measure)

    return let(
        array_compact(array(*map(get_violation, rules)).cast("array<string>")),
        lambda failed: counts.withField("failed", failed).withField(
            "kept", size(failed) == 0
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and results per document. ``base_failed`` means too short or repetitive."""
    base_metrics = lit([rule.measure for rule in BASE_RULES])
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed"),
    )
