"""Secret scans over every version of every file, each content scanned once per rule version.

Contents are known by their SHA-256. A ledger table lists which rules have
scanned which content and what they found. A run scans only the pairs of
content and rule version that the ledger lacks, adds them to it, and joins the
findings back to every path that holds the content. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``min_chars`` characters or more.

    Change ``version`` with the pattern, so that contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Rules in the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)

_LEDGER = ("blob_id binary, rules array<string>, "
           "findings array<struct<rule: string, start: bigint, stop: bigint>>")


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob_id, rules, findings) of contents, each scanned by the rules that ``todo`` names.

    ``split`` gives the text between matches. Its lengths and those of the
    matches, added up in order, are the places of the matches.
    """

    def hits(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        return F.when(F.array_contains("todo", rule.name) & F.col("content").rlike(rule.pattern), F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.min_chars).alias("min_chars"), F.arrays_zip(
                F.transform(F.split("content", rule.pattern, -1), F.length).alias("gap"),
                F.transform(F.regexp_extract_all("content", pattern, F.lit(0)), F.length).alias("chars"),
                F.transform(F.regexp_extract_all("content", pattern, F.lit(rule.group)), F.length).alias("value")).alias("m")))

    found = blobs.select("blob_id", "todo", F.array_compact(F.array(*[hits(r) for r in rules])).alias("hits"))
    found = found.select("blob_id", "todo", F.explode_outer("hits").alias("hit")).select(
        "blob_id", "todo", "hit.rule", "hit.min_chars", F.posexplode_outer("hit.m").alias("k", "m"))
    before = Window.partitionBy("blob_id", "rule").orderBy("k")
    stop = F.sum(F.col("m.gap") + F.coalesce("m.chars", F.lit(0))).over(before)
    found = found.withColumn("stop", stop.cast("long")).withColumn("start", F.col("stop") - F.col("m.chars"))
    finding = F.when(F.col("m.value") >= F.col("min_chars"), F.struct("rule", "start", "stop"))
    return found.groupBy("blob_id").agg(F.first("todo").alias("rules"), F.collect_list(finding).alias("findings"))


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", content: str = "content",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan contents that ``ledger`` has not seen under the current rules, and list the findings of every path.

    ``versions`` has one row per path and version; other columns are ignored.
    Returns, per row, the path, blob_id and findings (kind, start, stop),
    ordered by start and then as the rules are listed. Places count characters
    from 0, and stop is exclusive. Null contents are empty, repeated rows each
    get their findings, and a path may be null.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)  # so that there is one to read
    text = F.coalesce(F.col(content).cast("string"), F.lit(""))
    blob_id = F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob_id")
    names = F.array(*[F.lit(r.name) for r in rules])

    done = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob_id").agg(F.flatten(F.collect_list("rules")).alias("done"))
    blobs = versions.select(blob_id, text.alias("content")).dropDuplicates(["blob_id"]).join(done, "blob_id", "left")
    todo = F.when(F.col("done").isNull(), names).otherwise(F.array_except(names, "done"))
    unseen = blobs.select("blob_id", "content", todo.alias("todo")).filter(F.size("todo") > 0)
    _scan(unseen, rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(r.name), F.lit(k))])
    kinds = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.kind))])
    listed = (spark.read.schema(_LEDGER).parquet(ledger).filter(F.size("findings") > 0)
              .select("blob_id", F.explode("findings").alias("f")).filter(F.array_contains(names, F.col("f.rule")))
              .groupBy("blob_id").agg(F.sort_array(F.collect_set(
                  F.struct("f.start", order[F.col("f.rule")].alias("k"), "f.stop", kinds[F.col("f.rule")].alias("kind")))).alias("found")))
    findings = F.coalesce(
        F.transform("found", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["stop"].alias("stop"))),
        F.array().cast("array<struct<kind: string, start: bigint, stop: bigint>>"))
    return versions.select(F.col(path), blob_id).join(listed, "blob_id", "left").select(path, "blob_id", findings.alias("findings"))
