"""Incremental secret scanning across every stored version of every text.

A *blob* is a text identified by its SHA-256 hash. The *ledger* is an append-only Parquet table that records the rule
versions applied to each blob and their findings. Each run scans only the (blob, rule version) pairs missing from the
ledger, so unchanged and duplicate texts are only hashed, and adding a rule requires one pass with that rule alone.
The ledger stores match offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.membership import may_be_among
from lanecast.llm.scratch import scratch_tables
from lanecast.llm.texts import apply_arrow_udf, sanitize_text
from lanecast.sources import files

_FINDINGS_SCHEMA = "array<struct<rule:string,start:long,end:long>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """Reports the leftmost non-overlapping matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever the rule definition changes."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the start and exclusive end offsets of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published credential formats: PEM private keys, JSON web tokens, HTTP bearer tokens, passwords in URLs, and the
# prefixed tokens of common code hosting, chat, payment and cloud services.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,32}-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer +[\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
    Rule(
        "service_token",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[\w-]{10,}|sk_live_\w{16,}|AIza[\w-]{35}",
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per `blob` scan, with its `rules` and `findings`. Empty before the first run."""
    files.make_folder(spark, ledger_path)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def scan_secrets(
    docs: DataFrame,
    ledger_path: str,
    key_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally scan the `text` of each document version, update the ledger and return the findings.

    Interrupted or concurrent runs may scan a (blob, rule version) pair twice, but this does not affect the results.

    Args:
        key_cols: Columns that identify a document version, such as path and commit. Nulls and duplicates are allowed.

    Returns:
        One row per input row, with the key columns and `findings`: `kind`, `start` and exclusive `end` in code points,
        sorted by start offset and then by rule order. Null and empty texts have no findings.
    """
    spark = docs.sparkSession
    rule_ids = F.lit([rule.version for rule in rules]).cast("array<string>")
    key = F.struct(*key_cols).alias("key")
    blob_hash = F.unhex(F.sha2(sanitize_text(docs), 256)).alias("blob")
    texts = docs.select(key, blob_hash, sanitize_text(docs).alias("text")).withColumn(
        "holder", F.xxhash64("key")
    )
    blob_refs = files.checkpoint_to_shared_folder(texts.drop("text"))

    scanned = (
        read_ledger(spark, ledger_path)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rules")).alias("scanned"))
    )
    # Pick one representative `holder` per blob. Adding it to the join key avoids skew from heavily duplicated blobs.
    blobs = (
        blob_refs.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(scanned, "blob", "left")
    )
    missing = blobs.select(
        "blob",
        "holder",
        F.coalesce(F.array_except(rule_ids, "scanned"), rule_ids).alias("rules"),
    )
    with scratch_tables(spark, "secret-scan") as materialize:
        pending = materialize(missing.filter(F.size("rules") > 0))
        if n_pending := pending.count():
            # Prefilter: the pending set may be too large to broadcast, yet too small to justify shuffling all texts.
            if 2 * n_pending < blob_refs.count():
                texts = texts.filter(may_be_among(texts, pending, "holder"))
            pending_texts = texts.join(pending, ["blob", "holder"])
            scan_results = pending_texts.select(
                "blob", "rules", _scan_blobs(pending_texts, rules).alias("findings")
            )
            scan_results.distinct().write.parquet(ledger_path, mode="append")

    return blob_refs.join(
        _load_current_findings(spark, ledger_path, rules, rule_ids), "blob", "left"
    ).select("key.*", F.coalesce("findings", F.array()).alias("findings"))


def _scan_blobs(pending_texts: DataFrame, rules: Sequence[Rule]) -> Column:
    rules_by_id = {rule.version: rule for rule in rules}

    def apply_rules(texts: pa.Array, pending_rule_ids: pa.Array) -> list[list[tuple]]:
        return [
            [
                (rule_id, *span)
                for rule_id in rule_ids
                for span in rules_by_id[rule_id].spans(text)
            ]
            for text, rule_ids in zip(texts.to_pylist(), pending_rule_ids.to_pylist())
        ]

    return apply_arrow_udf(
        pending_texts, apply_rules, _FINDINGS_SCHEMA, "text", "rules"
    )


def _load_current_findings(
    spark: SparkSession, ledger_path: str, rules: Sequence[Rule], rule_ids: Column
) -> DataFrame:
    """Load each blob's findings for the current rule versions, checkpointed to allow skew join optimization."""
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    all_findings = read_ledger(spark, ledger_path).select("blob", F.inline("findings"))
    current = all_findings.withColumn(
        "place", F.array_position(rule_ids, F.col("rule")).cast("int")
    ).filter(F.col("place") > 0)
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "place", "end"))),
        lambda finding: F.struct(
            F.element_at(kinds, finding["place"]).alias("kind"),
            finding["start"],
            finding["end"],
        ),
    )
    findings = sorted_findings.cast("array<struct<kind:string,start:long,end:long>>")
    return files.checkpoint_to_shared_folder(
        current.groupBy("blob").agg(findings.alias("findings"))
    )
