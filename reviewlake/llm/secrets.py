"""Secret detection and redaction for source code, configuration and prose.

Three regexes cover the simple cases. In addition, a lexer parses common assignment syntaxes into
name-value pairs and resolves variable references to their literals. A literal is flagged based on
its estimated entropy and the sensitivity of the names it is assigned to, directly or indirectly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, sha2, struct, transform

from reviewlake.llm import tasks
from reviewlake.llm.expressions import filter_spans_by_kind, apply_edits, format_spans
from reviewlake.llm.tables import read_documents, unpack_row, pack_row

PLACEHOLDER = "[REDACTED]"
LITERAL = "literal"

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Sensitivity weights, matched against the words and adjacent word pairs of an identifier.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        "password passwd passphrase secret apikey privatekey accesskey".split(), 1.0
    ),
    **dict.fromkeys(
        "token credential credentials pwd authorization bearer".split(), 0.9
    ),
    **dict.fromkeys("auth key pass salt signature".split(), 0.6),
}

# Identifier suffixes that indicate metadata about a secret rather than its value.
METADATA_WORDS = frozenset(
    "count dir env field file header id label length name path prompt size type url".split()
)

_DUMMY_VALUE = re.compile(
    r"(?i)<.*>|\[.*\]|\{\{.*\}\}|\$\{?\w+\}?|changeme|your[_ -].*|(.)\1*"
)
_SECRET_PREFILTER = "[:=]|</|#define|AKIA|[0-9a-f]{32}"

_NAME = r"[A-Za-z_][\w.-]*"
_TARGET = re.compile(
    rf"""
      <(?P<element>{_NAME})>(?=[^\s<>]+</)
    | \#define[ \t]+(?P<macro>{_NAME})
    | (?<![\w.-])-{{0,2}}(?P<name>{_NAME})["']?\]?[ \t]*
      (?::[ \t]*(?:&?str|[sS]tring|bytes)[ \t]*=|:=|=>|=(?!=)|:(?![:/]))
    """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""
    (?:
      [bfru]?(?P<quote>(?P<multiline>\"{3}|'{3}|`)|["'])
      (?P<quoted>(?(multiline)(?s:\\.|[^\\])*?|(?:\\.|[^\\\n])*?))(?P=quote)
    | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])+)(?P<call>[(\[])?
    )(?P<plus>[ \t]*\+)?
    """,
    re.VERBOSE,
)
_BLANKS = re.compile(r"[ \t]*")
_PADDED_BASE64 = re.compile(r"[\w-]+=(?!\S)")
_REFERENCE = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_VARIABLE = re.compile(
    r"_*[A-Za-z]+([._]+[A-Za-z]+)+|[A-Za-z]?[a-z]+([A-Z][a-z]{2,})*[.!?:]?"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LINE_END = re.compile(r"[ \t\r]*(\n|\Z|</|#)")

_SPANS = (
    "array<struct<kind: string, start: int, end: int, value_start: int, score: double>>"
)
_SPAN_FIELDS = pa.struct(
    [("kind", pa.string())]
    + [(name, pa.int32()) for name in ("start", "end", "value_start")]
    + [("score", pa.float64())]
)

# Entropy cap, in bits. Additional entropy does not raise a value's score.
_STRONG_BITS = 64
_MIN_LENGTH = 6
_ALPHABETS = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^A-Za-z0-9]": 32}


class Secret(NamedTuple):
    """A finding spanning ``start`` to ``end``. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float = 1.0


class Constant(NamedTuple):
    """An assignment, with its literal spans and the indices of earlier constants it references."""

    name: str
    literals: list[tuple[int, int]]
    includes: list[int]


def scan_text(text: str, min_score: float = 0.4) -> list[Secret]:
    """Return all findings in ``text``, ordered by start offset and then by kind."""
    findings = [
        Secret(kind, *match.span(), match.start(match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    matched_spans = {(secret.value_start, secret.end) for secret in findings}
    findings += [
        Secret(LITERAL, start, end, start, score)
        for start, end, score in _score_literals(text)
        if score >= min_score and (start, end) not in matched_spans
    ]
    return sorted(findings, key=lambda secret: secret.start)


def parse_assignments(text: str) -> list[Constant]:
    """Parse ``name = value`` style assignments in code, JSON, YAML, XML, shell and query strings.

    A value is a concatenation of quoted literals, unquoted literals and variable references.
    References, including interpolated ones, resolve to the most recent assignment.

    Literals in triple quotes or backticks can span multiple lines. They may embed a script or a
    configuration file, so assignments inside them are parsed as well.
    """
    constants: list[Constant] = []
    symbol_table: dict[str, int] = {}
    consumed_starts: set[int] = set()
    closing_quotes: set[int] = set()
    position = 0
    while target := _TARGET.search(text, position):
        constant = Constant(target[target.lastgroup], [], [])
        position, rescan_start = target.end(), None
        at_line_start = _is_at_line_start(text, target)
        while operand := _next_operand(text, position):
            # Consume each operand only once so that rescanning stays linear.
            if operand.start() in consumed_starts:
                break
            consumed_starts.add(operand.start())
            if "\n" in operand[0]:
                if operand.start("quote") in closing_quotes:
                    break
                closing_quotes.add(operand.end("quoted"))
                rescan_start = rescan_start or operand.start("quoted")
            _add_operand(constant, operand, symbol_table, at_line_start)
            position = operand.end()
            if not operand["plus"]:
                break
        symbol_table[constant.name] = len(constants)
        constants.append(constant)
        position = rescan_start or position
    return constants


def _next_operand(text: str, position: int) -> re.Match | None:
    """Match the next operand, unless it starts a new assignment, as in ``note: key = value``."""
    start = _BLANKS.match(text, position).end()
    if _TARGET.match(text, start) and not _PADDED_BASE64.match(text, start):
        return None
    return _OPERAND.match(text, start)


def _is_at_line_start(text: str, target: re.Match) -> bool:
    start = target.start()
    while start and text[start - 1] in " \t":
        start -= 1
    return not start or text.endswith(("\n", ">", "export"), 0, start)


def _add_operand(
    constant: Constant,
    operand: re.Match,
    symbol_table: dict[str, int],
    at_line_start: bool,
) -> None:
    group = "bare" if operand["bare"] else "quoted"
    value, text = operand[group], operand.string
    if operand["call"]:
        return
    if group == "bare" and value in symbol_table:
        constant.includes.append(symbol_table[value])
        return
    # Treat an unquoted word as prose or an unknown variable unless it ends a config line.
    if group == "bare" and (_VARIABLE.fullmatch(value) or not value.isascii()):
        if not (
            value.isalpha() and at_line_start and _LINE_END.match(text, operand.end())
        ):
            return
    start, end = operand.span(group)
    for reference in _REFERENCE.finditer(text, start, end):
        if (name := reference[reference.lastindex]) in symbol_table:
            constant.includes.append(symbol_table[name])
            constant.literals.append((start, reference.start()))
            start = reference.end()
    constant.literals.append((start, end))


def _score_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """Yield each literal's span with the highest score of any constant that includes it.

    Entropy propagates forward through references and scores propagate backward. Values are never
    expanded, so runtime stays linear however often constants are reused.
    """
    constants = parse_assignments(text)
    bits, lengths = [], []
    for _, literals, includes in constants:
        values = [text[start:end] for start, end in literals]
        bits.append(
            min(sum(map(_bits, values)) + sum(bits[i] for i in includes), _STRONG_BITS)
        )
        lengths.append(
            min(sum(map(len, values)) + sum(lengths[i] for i in includes), _MIN_LENGTH)
        )
    scores = [
        score_name_sensitivity(constant.name)
        * entropy
        / _STRONG_BITS
        * (length >= _MIN_LENGTH)
        for constant, entropy, length in zip(constants, bits, lengths)
    ]
    for index in reversed(range(len(constants))):
        for included in constants[index].includes:
            scores[included] = max(scores[included], scores[index])
        for start, end in constants[index].literals:
            if _bits(text[start:end]):
                yield start, end, scores[index]


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name like ``dbPassword`` or ``API_KEY`` is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    bigrams = map("".join, zip(words, words[1:]))
    return max(SENSITIVE_WORDS.get(term, 0.0) for term in [*words, *bigrams])


def _bits(literal: str) -> float:
    """Estimate a literal's entropy in bits: zero for placeholders, and capped for plain words."""
    if not literal.strip() or _DUMMY_VALUE.fullmatch(literal.strip()):
        return 0.0
    alphabet_size = sum(
        size for pattern, size in _ALPHABETS.items() if re.search(pattern, literal)
    )
    bits = len(set(literal)) * math.log2(alphabet_size)
    return (
        min(bits, _STRONG_BITS / 2)
        if " " in literal or _VARIABLE.fullmatch(literal)
        else bits
    )


def find_secrets(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """Add a ``secrets`` array of findings in the full ``text``, with offsets in code points.

    Rows are scanned independently without a shuffle, so duplicates and null ids are preserved.
    Null or empty text has no findings. Findings with the same start follow the order of
    ``PATTERNS``, with literals last. Replaces any existing ``secrets`` column.
    """
    tasks.ship_library(docs.sparkSession)

    @arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        is_candidate = pc.match_substring_regex(texts, _SECRET_PREFILTER).fill_null(
            False
        )
        for row in np.flatnonzero(is_candidate):
            findings[row] = scan_text(texts[row].as_py(), min_score)
        return pa.array(findings, pa.list_(_SPAN_FIELDS))

    # Mark the UDF nondeterministic so Spark does not inline it into every downstream expression.
    return docs.withColumn(
        "secrets", scan.asNondeterministic()(col("text").cast("string"))
    )


def redact_secrets(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """Replace every secret in ``text`` with ``PLACEHOLDER``, keeping all rows and columns.

    Names and quotes are preserved, overlapping findings share one placeholder, and nulls stay null.
    """
    scanned_df = find_secrets(docs.select(pack_row(), "text"), min_score)
    edits = transform(
        "secrets",
        lambda s: struct(
            s["value_start"].alias("start"),
            s["end"],
            lit(PLACEHOLDER).alias("replacement"),
        ),
    )
    return unpack_row(scanned_df, text=apply_edits(col("text"), edits))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the regex findings' counts by kind and digest, plus all ``spans``."""
    findings = col("secrets")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(findings, kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans_by_kind(findings, *PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
    )
