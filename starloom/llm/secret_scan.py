"""Incremental secret scanning across all file versions, with a cache to avoid rescanning.

Each text is a *blob*, content-addressed by its SHA-256. The cache records which rule versions have
run on each blob, along with their findings. A run scans only the uncached (blob, rule version)
pairs, processes each blob once however many paths reference it, and joins the findings back to all
paths. The cache stores offsets, never the secrets themselves. Only built-in expressions are used.

Null text is treated as the empty blob. Every input row produces an output row, including duplicates
and rows with a null path. Offsets are in code points, and end offsets are exclusive.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from starloom.functions.binding import let
from starloom.llm.corpus import running_totals, text_or_empty
from starloom.operators.skew import salted_join
from starloom.runtime import checkpoint, create_literal_df
from starloom.sources.files import exists

MAX_BROADCAST_BLOBS = 100_000
_FINDINGS_TYPE = "array<struct<start int, end int, kind string, rule_version string>>"
_SCAN_CACHE_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must never match an empty string. A match whose ``group`` is shorter than
    ``min_length`` is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An id derived from the rule definition, so editing a rule invalidates its cached results."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of some widely used credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[\w-]{35}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


@dataclass(frozen=True)
class BlobScanCache:
    """A Parquet-backed cache of scan results, with one row per blob scan.

    Each row stores both the rule versions that ran and their findings, so an interrupted run never
    marks a blob as scanned without its findings. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read all cache entries: ``blob``, ``rule_versions`` and ``findings``."""
        if not exists(self.spark, self.folder):
            return create_literal_df(self.spark, [], _SCAN_CACHE_SCHEMA)
        return self.spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self.folder)

    def scan(
        self,
        versions_df: DataFrame,
        path_columns: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan any uncached ``text`` values, update the cache and return findings for every row.

        Returns the ``path_columns`` (such as repository, path and commit), the ``blob`` and the
        ``findings`` of the given rules, sorted by offset.
        """
        blob_hash = unhex(sha2(text_or_empty(), 256)).alias("blob")
        paths_df = checkpoint(
            versions_df.select(struct(*path_columns).alias("path"), blob_hash)
        )
        blob_counts_df = checkpoint(paths_df.groupBy("blob").count())
        self._scan_unseen(
            versions_df.select(blob_hash, text_or_empty().alias("text")),
            blob_counts_df,
            rules,
        )

        is_active_rule = col("finding.rule_version").isin(
            [rule.version for rule in rules]
        )
        findings_df = (
            self.read()
            .select("blob", explode("findings").alias("finding"))
            .where(is_active_rule)
            .groupBy("blob")
            .agg(sort_array(collect_set("finding")).alias("findings"))
        )
        return salted_join(
            paths_df, findings_df, ["blob"], ["path"], "left", blob_counts_df
        ).select(
            "path.*",
            lower(F.hex("blob")).alias("blob"),
            coalesce("findings", array().cast(_FINDINGS_TYPE)).alias("findings"),
        )

    def _scan_unseen(
        self, texts_df: DataFrame, blobs_df: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        cached_versions = flatten(collect_list("rule_versions")).alias("ran")
        active_versions = lit([rule.version for rule in rules])
        pending_df = checkpoint(
            blobs_df.join(
                self.read().groupBy("blob").agg(cached_versions), "blob", "left"
            )
            .withColumn(
                "rule_versions",
                coalesce(array_except(active_versions, "ran"), active_versions),
            )
            .where(size("rule_versions") > 0)
            .select("blob", "rule_versions")
        )
        pending_count = pending_df.count()
        if not pending_count:
            return
        if pending_count <= MAX_BROADCAST_BLOBS:
            texts_df = texts_df.join(
                broadcast(pending_df.select("blob")), "blob", "left_semi"
            )
        rule_findings = (
            when(
                array_contains("rule_versions", rule.version),
                _find_rule_matches(col("text"), rule),
            )
            for rule in rules
        )
        findings = flatten(array_compact(array(*rule_findings))).alias("findings")
        to_scan_df = texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")
        to_scan_df.select("blob", "rule_versions", findings).write.mode(
            "append"
        ).parquet(self.folder)


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return the rule's findings, or null if the pattern has no matches.

    Offsets are derived by splitting on the pattern and summing the gap and match lengths.
    """

    def build_finding(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
            lit(rule.version).alias("rule_version"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        findings = zip_with(matches, running_totals(segment_lengths), build_finding)
        if not rule.min_length:
            return findings
        group_values = regexp_extract_all(text, lit(rule.pattern), rule.group)
        valid_findings = zip_with(
            findings,
            group_values,
            lambda finding, value: when(length(value) >= rule.min_length, finding),
        )
        return array_compact(valid_findings)

    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return let(
        matches,
        lambda match_array: when(size(match_array) > 0, locate_matches(match_array)),
    )
