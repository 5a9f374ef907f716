"""Incremental secret scanning over a ledger of content-addressed blobs, in pure Spark SQL.

Each version of each path is identified by the SHA-256 of its text. The ledger has one row per
scanned (blob, rule version) pair, with the matched spans. A run scans only the pairs missing from
the ledger and joins the findings back to all paths. Duplicate and unchanged files are therefore
scanned once, and editing a rule reruns only that rule. The ledger never stores secret values.
"""

import codecs
import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.corpus import read_table, unique_column_name, text_or_empty
from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.skew import HotKeys
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.scratch import materialize, new_scratch_path

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects leftmost, non-overlapping, non-empty matches of a Java regex ``pattern``.

    A match is dropped if its capture ``group`` has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the matching criteria. Renaming the rule does not change it."""
        definition = f"{self.min_length}:{self.group}:{self.pattern}"
        return hashlib.sha256(definition.encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented formats of keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[0-9]{6,}-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)

RULES = BASE_RULES + FORMAT_RULES

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: long, end: long>>)"
_EMPTY_FINDINGS_SQL = (
    "CAST(array() AS array<struct<kind: string, start: long, end: long>>)"
)


def scan_secrets(
    versions: DataFrame,
    ledger: Table,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``path_columns`` and ``findings``.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are
    sorted by start, with ties broken by rule order.

    Null text is treated as empty and has no findings. Every input row yields an output row,
    including duplicates and null paths. Other columns are ignored; empty input gives empty output.
    """
    blob_col = unique_column_name(versions, "blob")
    path_hash_col = unique_column_name(versions, "place")
    texts = versions.withColumns(
        {blob_col: _content_hash(), path_hash_col: F.xxhash64(*path_columns)}
    )
    manifest = materialize(texts.select(*path_columns, blob_col, path_hash_col))
    _update_ledger(
        ledger,
        manifest.select(blob_col, path_hash_col).toDF("blob", "place"),
        texts.select(blob_col, path_hash_col, text_or_empty()).toDF(
            "blob", "place", "text"
        ),
        rules,
    )
    findings_df = materialize(_read_findings(ledger, rules)).withColumnRenamed(
        "blob", blob_col
    )
    return salted_join(
        manifest.drop(path_hash_col), findings_df, [blob_col], "left"
    ).select(
        *path_columns,
        F.coalesce("findings", F.expr(_EMPTY_FINDINGS_SQL)).alias("findings"),
    )


def redact_secrets(
    documents: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule] = RULES,
    marker: str = REDACTED,
) -> DataFrame:
    """Replace each text span covered by findings with ``marker``, keeping all rows and columns.

    Rows without findings, including those with null text, are unchanged. In redacted rows,
    ``n_chars`` is set to the new length if that column exists.
    """
    blob_col = unique_column_name(documents, "blob")
    findings_col = unique_column_name(documents, "findings")
    texts = documents.select(_content_hash(), F.xxhash64("doc_id"), text_or_empty())
    texts = texts.toDF("blob", "place", "text")
    manifest = materialize(texts.drop("text"))
    _update_ledger(ledger, manifest, texts, rules)

    findings_df = materialize(_read_findings(ledger, rules)).toDF(
        blob_col, findings_col
    )
    hot_keys = HotKeys.find(manifest, ["blob"]).on(blob_col)
    df = salted_join(
        documents.withColumn(blob_col, _content_hash()),
        findings_df,
        [blob_col],
        "left",
        hot_keys,
    )
    has_no_findings = F.col(findings_col).isNull()
    redacted_text = _redact_text(F.col("text"), F.col(findings_col), marker)
    df = df.withColumn(
        "text", F.when(has_no_findings, F.col("text")).otherwise(redacted_text)
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars", F.when(has_no_findings, F.col("n_chars")).otherwise(length)
        )
    return df.drop(blob_col, findings_col)


def query_scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all documents using a new ledger and summarize the findings per document."""
    ledger = Table(spark, new_scratch_path(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, sf_dir, "documents"), ledger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _update_ledger(
    ledger: Table, manifest: DataFrame, texts: DataFrame, rules: Sequence[SecretRule]
) -> None:
    """Scan and append the missing (blob, rule version) pairs, using one copy of each blob."""
    rules_by_version = {rule.version: rule for rule in rules}
    pending = manifest.groupBy("blob").agg(
        F.min("place").alias("place"), F.lit(list(rules_by_version)).alias("unseen")
    )
    if ledger.version():
        scanned = (
            ledger.read()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        missing_versions = F.coalesce(F.array_except("unseen", "seen"), "unseen")
        pending = (
            pending.join(scanned, "blob", "left")
            .withColumn("unseen", missing_versions)
            .drop("seen")
        )
    pending = materialize(pending.filter(F.size("unseen") > 0))
    if ledger.version() and pending.isEmpty():
        return

    scan_exprs = [
        F.when(
            F.array_contains("unseen", version),
            F.struct(
                F.lit(version).alias("rule_version"),
                _find_match_spans(rule).alias("spans"),
            ),
        )
        for version, rule in rules_by_version.items()
    ]
    join_keys = ["blob", "place"]
    ledger.append(
        salted_join(texts, pending, join_keys, hot=HotKeys.find(manifest, join_keys))
        .dropDuplicates(join_keys)
        .select("blob", F.inline(F.array_compact(F.array(*scan_exprs))))
    )


def _read_findings(ledger: Table, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the sorted ``findings`` for each ``blob`` that matches at least one of ``rules``."""
    spans_by_version = F.map_from_entries(
        F.collect_set(F.struct("rule_version", "spans"))
    )
    kinds = F.lit([rule.kind for rule in rules])

    def tag_rule_spans(rule_index: int) -> Column:
        rule_spans = F.try_element_at("spans", F.lit(rules[rule_index].version))
        return F.transform(
            F.coalesce(rule_spans, F.expr(_EMPTY_SPANS_SQL)),
            lambda s: _struct(start=s["start"], rule=F.lit(rule_index), end=s["end"]),
        )

    findings = F.transform(
        F.sort_array(F.concat(*map(tag_rule_spans, range(len(rules))))),
        lambda s: _struct(kind=kinds[s["rule"]], start=s["start"], end=s["end"]),
    )
    return (
        ledger.read()
        .filter(
            F.col("rule_version").isin([rule.version for rule in rules])
            & (F.size("spans") > 0)
        )
        .groupBy("blob")
        .agg(spans_by_version.alias("spans"))
        .select("blob", findings.alias("findings"))
    )


def _find_match_spans(rule: SecretRule) -> Column:
    """Return the start and end offsets of the rule's matches in ``text``.

    Spark returns matched strings but not their offsets. Since gaps and matches alternate in the
    text, the cumulative sum of their lengths gives the end offset of each match.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.length(m))
        )
        spans = F.zip_with(
            matches, ends, lambda m, end: _struct(start=end - F.length(m), end=end)
        )
        captures = F.regexp_extract_all(text, pattern, rule.group)
        valid_spans = F.zip_with(
            spans, captures, lambda s, c: F.when(F.length(c) >= rule.min_length, s)
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans)).otherwise(
            F.expr(_EMPTY_SPANS_SQL)
        )

    # Bind the matches to a lambda variable via a single-element array to evaluate them only once.
    return F.transform(F.array(F.regexp_extract_all(text, pattern, 0)), compute_spans)[
        0
    ]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes; appending to an array would be quadratic."""

    def make_scan_step(
        step: Column, sums: Column
    ) -> Callable[[Column, Column], Column]:
        stride = F.pow(2, step).cast("int")
        return lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))

    def accumulate(long_values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(long_values) + 0.5).cast("int"))
        return F.aggregate(
            steps, long_values, lambda acc, k: F.transform(acc, make_scan_step(k, acc))
        )

    return F.transform(F.array(values.cast("array<long>")), accumulate)[0]


def _redact_text(text: Column, findings: Column, marker: str) -> Column:
    """Replace findings with ``marker``, merging overlapping and adjacent spans.

    With starts and ends sorted independently, a gap exists only where an end precedes the next start.
    """
    ends = F.array_prepend(F.sort_array(findings["end"]), 0)
    starts = F.array_append(F.sort_array(findings["start"]), F.length(text))
    gaps = F.filter(
        F.zip_with(
            ends, starts, lambda end, start: _struct(at=end, length=start - end)
        ),
        lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(findings)),
    )

    # UTF-32 is fixed-width, so a character's offset is known without scanning the preceding text.
    def extract_gap(utf32_bytes: Column, gap: Column) -> Column:
        gap_bytes = F.substring(utf32_bytes, 4 * gap["at"] + 1, 4 * gap["length"])
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

    encoded = F.array(F.encode(text, "UTF-32"))
    segments = F.transform(
        encoded, lambda data: F.transform(gaps, lambda gap: extract_gap(data, gap))
    )
    return F.array_join(segments[0], marker)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
