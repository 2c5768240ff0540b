"""Incremental secret scans over content-addressed texts.

Every distinct text is one blob, named by its SHA-256. A ledger records which blob was scanned
under which version of the rules, with the spans found. A run scans only pairs the ledger lacks;
findings are then joined back to every row that holds the blob.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.names import unused_names
from tidyframe.operators.joins import settled
from tidyframe.sinks.files import HadoopFiles

#: ``clear`` is where the text between this span and those before it begins.
SPAN = "array<struct<start:int,rule:int,end:int,kind:string,clear:int>>"
LEDGER = f"blob_id binary, rule_version string, spans {SPAN}"
PLACEHOLDER = "[secret]"
#: Texts are cut into pieces of this many characters (a power of two) to reach any place in them quickly.
PIECE = 4096


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)


def rule_version(rules: tuple[SecretRule, ...]) -> str:
    """A name for this exact set of rules; any change gives another."""
    return hashlib.sha256(repr([astuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def _matches(text: Column, number: int, rule: SecretRule) -> Column:
    """All matches of one rule in order: characters since the match before, its own, and those of the value."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("width"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )

    def match(entry: Column, place: Column) -> Column:
        kept = (entry["value"] >= rule.shortest).alias("kept")
        return F.struct(F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), place.alias("place"), entry["gap"].alias("gap"), entry["width"].alias("width"), kept)

    none = F.array().cast("array<struct<rule:int,kind:string,place:int,gap:int,width:int,kept:boolean>>")
    return F.when(text.rlike(rule.pattern), F.transform(found, match)).otherwise(none)


def secret_spans(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(blob_id, spans) of texts with distinct ids: all spans of all rules, by start and then by the rules' order.

    Spans are in code points, end exclusive. A match ends after all that came before it, so running
    sums over a text's matches place them, in time that grows with the number of matches alone.
    """
    found = F.concat(*[_matches(F.col("text"), number, rule) for number, rule in enumerate(rules)])
    matches = blobs.select("blob_id", F.explode_outer(found).alias("match")).select("blob_id", "match.*")
    so_far = Window.partitionBy("blob_id", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.coalesce("width", F.lit(0))).over(so_far).cast("int"))
    placed = placed.withColumn("start", F.col("end") - F.col("width"))
    earlier = Window.partitionBy("blob_id").orderBy("start", "rule").rowsBetween(Window.unboundedPreceding, -1)
    clear = F.coalesce(F.max(F.when(F.col("kept"), F.col("end"))).over(earlier), F.lit(0))
    spans = F.collect_list(F.when(F.col("kept"), F.struct("start", "rule", "end", "kind", "clear")))
    return placed.withColumn("clear", clear).groupBy("blob_id").agg(F.sort_array(spans).cast(SPAN).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` for each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by a placeholder; overlapping spans become one."""

    def part(pieces: Column, start: Column, end: Column | None = None) -> Column:
        first = F.shiftright(start, PIECE.bit_length() - 1)
        count = F.size(pieces) if end is None else F.shiftright(end, PIECE.bit_length() - 1) - first + 1
        length = F.lit(PIECE * 2**18) if end is None else end - start
        return F.substring(F.array_join(F.slice(pieces, first + 1, count), ""), start.bitwiseAND(PIECE - 1) + 1, length)

    def clean(held: Column) -> Column:
        hidden = F.transform(
            F.filter(held["spans"], lambda span: span["start"] >= span["clear"]),
            lambda span: F.concat(part(held["pieces"], span["clear"], span["start"]), F.lit(PLACEHOLDER)),
        )
        rest = F.coalesce(F.array_max(F.transform(held["spans"], lambda span: span["end"])), F.lit(0))
        return F.concat(F.array_join(hidden, ""), part(held["pieces"], rest))

    # As part of an array's one element, the pieces are cut once and not again for every span.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.transform(F.array(F.struct(pieces.alias("pieces"), spans.alias("spans"))), clean)[0]


def _blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_blobs(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan the texts not yet in the ledger folder, record them there and return its findings.

    Copies of a text are one blob, collapsed before the shuffle. A run that stops leaves only
    whole Parquet commits, so the next one scans what is missing.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    known = HadoopFiles(spark).exists(ledger)
    blobs = docs.select(_blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = blobs.groupBy("blob_id").agg(F.first("text").alias("text"))
    if known:
        seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == version)
        unseen = unseen.join(seen, "blob_id", "left_anti")
    secret_spans(unseen, rules).select("blob_id", F.lit(version).alias("rule_version"), "spans").write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER).parquet(ledger)
    return findings.where((F.col("rule_version") == version) & (F.size("spans") > 0)).dropDuplicates(["blob_id"])


def with_secrets(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES, into: str = "spans") -> DataFrame:
    """Every row with the secret spans of its text, scanned only if the ledger lacks the text.

    Null and empty texts have no spans; repeated rows are all kept; a column already named
    ``into`` is replaced. Very long texts take time in proportion to their length and matches.
    """
    blob, found = unused_names(docs, "blob", "found")
    findings = settled(scan_new_blobs(docs, ledger, rules).select(F.col("blob_id").alias(blob), F.col("spans").alias(found)))
    return (
        docs.withColumn(blob, _blob_id(F.col("text")))
        .join(findings, blob, "left")
        .withColumn(into, F.coalesce(found, F.array().cast(SPAN)))
        .drop(blob, found)
    )


def secret_report(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document: secrets of each kind, a digest of the spans and the spans themselves."""
    spans = F.col("spans")
    kinds = F.transform(spans, lambda span: span["kind"])

    def count(kind: str) -> Column:
        return (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")

    return with_secrets(docs.select("doc_id", "text"), ledger).select(
        "doc_id", *[count(rule.kind) for rule in RULES], F.sha2(span_text(spans), 256).alias("base_sha256"), span_text(spans).alias("spans")
    )
