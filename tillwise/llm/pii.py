"""Detect and redact PII, using validated format matches as seeds to bootstrap other identifiers from context.

Each identifier-like string is a mention of an instance (a distinct value), and the surrounding words form its
context patterns, such as ``call me at _``. Patterns and instances form a bipartite graph. A pattern's confidence
is based on the share of its instances known to be PII, and an instance takes the highest confidence among its
trusted patterns. Scoring the two alternately propagates confidence from the seeds to identifiers that match no
known format.
"""

import re
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import blockwise_udf
from tillwise.llm.corpus import key_documents
from tillwise.operators.salting import salted_join
from tillwise.sources.scratch import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET, DISCOVERED = "secret", "identifier"
KINDS = (*BASE_KINDS, SECRET, DISCOVERED)

# Secrets are detected by assignment to a sensitive name, or by an AWS access key or GitHub token prefix.
SECRET_ASSIGNMENT_PATTERN = r"(?i:token|key|secret|password)[\"']? ?[=:] ?[\"']?"
API_KEY_PATTERN = "AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}"

# The "value" group captures the match. Alternatives without it consume runs in which no match can start, which
# keeps the search linear on very long runs.
FORMATS = {
    "email": re.compile(
        r"(?P<value>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"(?P<value>[0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"(?P<value>[0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(?P<value>\+[0-9][ ().0-9-]+[0-9])"),
    SECRET: re.compile(
        rf"(?:{SECRET_ASSIGNMENT_PATTERN}(?=[\w+/-]*[0-9])|\b(?={API_KEY_PATTERN}))(?P<value>[A-Za-z0-9_+/-]{{12,}})"
    ),
}
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@-])(?:[0-9](?:[ ./-]?[0-9]){5,}(?![\w@-])|(?=[\w-]*?[0-9@])[\w@-]{6,})"
)
CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
CONTEXT_CHARACTERS = 64

MENTION_TYPE = "array<struct<kind: string, start: bigint, end: bigint, value: string, patterns: array<string>>>"
MENTION_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "value": pa.string(),
    "patterns": pa.list_(pa.string()),
}


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for context pattern bootstrapping.

    A pattern is trusted if it scores at least ``min_confidence`` and has at least ``min_support`` known instances.
    ``doubt`` is a smoothing pseudocount of unknown instances added to every pattern, which penalizes rare patterns.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    doubt: float = 1.0

    def __post_init__(self):
        if self.doubt < 0:
            raise ValueError(
                "The doubt must not be negative, or scores could rise without end."
            )


@dataclass(frozen=True)
class PiiFindings:
    """PII detection results.

    ``documents`` holds ``doc_id, text, spans``. ``patterns`` holds ``pattern, confidence, support`` for each
    trusted pattern.
    """

    documents: DataFrame
    patterns: DataFrame


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "ip":
            return all(
                len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
                for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from a mention's line: the preceding one to three tokens, and the nearest token on each side."""

    def tokenize(context: str) -> list[str]:
        return [
            "#" if re.search("[0-9]", token) else token
            for token in CONTEXT_TOKEN.findall(context.lower())
        ]

    before = tokenize(
        text[max(start - CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    )
    after = tokenize(text[end : end + CONTEXT_CHARACTERS].partition("\n")[0])
    patterns = [
        " ".join([*before[-count:], "_"]) for count in (1, 2, 3) if count <= len(before)
    ]
    return [*patterns, f"{before[-1]} _ {after[0]}"] if before and after else patterns


def find_mentions(text: str) -> list[tuple]:
    """Return ``kind, start, end, value, patterns`` for each seed and each candidate that does not overlap a seed."""
    spans = [
        (kind, *match.span("value"))
        for kind, pattern in FORMATS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match["value"] and _is_valid(kind, match["value"])
    ]
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    spans += [
        (DISCOVERED, *match.span())
        for match in CANDIDATE_PATTERN.finditer(text)
        if seed_mask.find(1, *match.span()) < 0
    ]
    return [
        (kind, start, end, text[start:end], _extract_context_patterns(text, start, end))
        for kind, start, end in spans
    ]


def _find_mentions_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [find_mentions(text) for text in texts.to_pylist()],
        pa.list_(pa.struct(MENTION_FIELDS)),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return ``doc, kind, start, end, instance, patterns`` for each mention.

    Texts that cannot contain a mention are filtered out before the Python UDF runs.
    """
    mentions = blockwise_udf(_find_mentions_batch, MENTION_TYPE)(
        F.make_valid_utf8("text")
    )
    return (
        texts.filter(F.col("text").rlike(f"[0-9@]|{API_KEY_PATTERN}"))
        .select("doc", F.inline(mentions))
        .withColumn("instance", F.xxhash64(F.lower("value")))
        .drop("value")
    )


def _confidence_sum() -> Column:
    """Sum confidence as a decimal so the result is exact and independent of row order."""
    return F.sum(F.col("confidence").cast("decimal(18,6)"))


def _total_confidence(known_instances: DataFrame) -> Decimal | None:
    """Return the exact sum of all scores. Scores never decrease, so an unchanged sum indicates convergence."""
    return known_instances.agg(_confidence_sum()).first()[0]


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Score the ``pattern, instance`` graph until convergence and return the known instances and trusted patterns.

    Convergence is guaranteed because scores have six decimal places, never decrease and cannot exceed 1.
    """
    known_instances = seeds = materialize(
        seeds.distinct().withColumn("confidence", F.lit(1.0))
    )
    current_total = _total_confidence(known_instances)
    while True:
        trusted_patterns = materialize(
            salted_join(edges, known_instances, "instance", ["pattern"], "left")
            .groupBy("pattern")
            .agg(
                F.round(
                    _confidence_sum().cast("double") / (F.count("*") + settings.doubt),
                    6,
                ).alias("confidence"),
                F.count("confidence").alias("support"),
            )
            .filter(
                (F.col("confidence") >= settings.min_confidence)
                & (F.col("support") >= settings.min_support)
            )
        )
        propagated_scores = salted_join(
            edges, trusted_patterns, "pattern", ["instance"]
        ).select("instance", "confidence")
        known_instances = materialize(
            propagated_scores.union(seeds)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        previous_total = current_total
        current_total = _total_confidence(known_instances)
        if current_total == previous_total:
            break
    return known_instances, trusted_patterns


def find_personal_data(
    documents: DataFrame,
    known_values: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> PiiFindings:
    """Find email and IP addresses, card and phone numbers, secrets, and identifiers that appear in similar contexts.

    ``known_values`` supplies extra seeds in a ``value`` column. Each input row gets a ``spans`` array with structs
    of ``kind``, ``start``, ``end`` (code point offsets, end-exclusive) and ``confidence``, sorted in ``KINDS``
    order and then by start. Each format yields leftmost, non-overlapping matches, and a match that fails
    validation is discarded entirely; spans of different kinds may overlap. Every occurrence of a discovered value
    is flagged, regardless of case.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate texts and rows add no evidence,
    since patterns count distinct instances. Pattern thresholds are inclusive. Null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    texts = key_documents(documents)
    mentions = materialize(_extract_mentions(texts))
    is_seed = F.col("kind") != DISCOVERED
    seeds = mentions.filter(is_seed).select("instance")
    if known_values is not None:
        seeds = seeds.union(
            known_values.dropna(subset="value").select(F.xxhash64(F.lower("value")))
        )
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "instance").distinct()
    )
    known_instances, trusted_patterns = _bootstrap(edges, seeds, settings)

    discovered_mentions = salted_join(
        mentions.filter(~is_seed), known_instances, "instance", ["doc"]
    )
    seed_mentions = mentions.filter(is_seed).withColumn("confidence", F.lit(1.0))
    span = F.struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = F.sort_array(
        F.collect_set(
            F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
        )
    )
    spans = (
        seed_mentions.unionByName(discovered_mentions)
        .groupBy("doc")
        .agg(sorted_spans["span"].alias("spans"))
    )
    annotated = texts.join(spans, "doc", "left")
    return PiiFindings(
        annotated.select(
            "doc.doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
        ),
        trusted_patterns,
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(findings: PiiFindings) -> DataFrame:
    """Return ``doc_id, text`` with each span replaced by its kind, e.g. ``<email>``. Overlapping spans are merged."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return findings.documents.select(
        "doc_id", redact_batch(F.make_valid_utf8("text"), "spans").alias("text")
    )
