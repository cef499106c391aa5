"""Secret scan over every version of every file, with a ledger of blobs.

Versions are addressed by the SHA-256 of their content, so equal contents are
one blob wherever and whenever they occur.  A ledger remembers which blobs were
scanned with which rule versions, and what was found.  A scan reads only the
pairs of blob and rule that the ledger lacks, adds them to it, and joins the
findings back to all paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.shared import let
from vaxatlas.sources.storage import path_exists, saved

SPANS = "array<struct<start: int, rule: string, until: int>>"
#: Findings whose places are added up together.
GROUP = 128
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are leftmost and don't overlap.  A match counts if group ``group``
    has at least ``least`` characters.  A pattern that asks for the length itself
    is far cheaper, as ordinary words then don't match.  Raise ``version`` with
    every change to what the rule finds, and blobs are scanned again for this
    rule alone.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A look-ahead at two letters rules out most places before the words are tried.

#: Assignments to names of secrets, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", "(?i)(?=[apst][aeop])(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8, 2),
    Rule("access", "AKIA[A-Z0-9]{12,}", 0),
    Rule("hex", "[0-9a-f]{32,}", 0),
)

#: Private key blocks, signed web tokens and tokens with a known prefix.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", 30),
    Rule("prefixed", "(?=[gsx][hko])(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]+", 20),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Matches of ``rule`` as (start, rule, until), in characters from 0.

    The text between matches comes from splitting at the same pattern, so the
    lengths of both add up to positions.
    """
    pattern = F.lit(rule.pattern)
    nothing = F.array().cast(SPANS)

    def located(gaps: Column) -> Column:
        matches = F.regexp_extract_all(text, pattern, F.lit(0))
        checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
        found = F.zip_with(
            F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), matches, lambda g, m: F.struct(F.char_length(g).alias("gap"), F.char_length(m).alias("size"))),
            checked,
            lambda x, c: F.struct(x["gap"].alias("gap"), x["size"].alias("size"), (F.char_length(c) >= rule.least).alias("counts")),
        )
        return let(found, placed)

    def placed(parts: Column) -> Column:
        def add(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            until = start + x["size"]
            span = F.array(F.struct(start.alias("start"), F.lit(rule.key).alias("rule"), until.alias("until")))
            return F.struct(until.alias("at"), F.when(x["counts"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        def add_group(state: Column, group: Column) -> Column:
            inside = F.aggregate(group, F.struct(state["at"].alias("at"), nothing.alias("spans")), add)
            return let(inside, lambda i: F.struct(i["at"].alias("at"), F.concat(state["groups"], F.array(i["spans"])).alias("groups")))

        # Adding to an array copies it, so spans are gathered in groups.
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / GROUP).cast("int")), lambda i: F.slice(parts, i * GROUP + 1, F.lit(GROUP)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("groups"))
        return F.aggregate(groups, start, add_group, lambda s: F.flatten(s["groups"]))

    pieces = F.transform(F.array(F.split(text, rule.pattern, -1)), lambda gaps: F.when(F.size(gaps) > 1, located(gaps)).otherwise(nothing))
    return F.when(text.rlike(rule.pattern), pieces[0]).otherwise(nothing)


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = (*BASE_RULES, *MORE_RULES)) -> DataFrame:
    """(path, blob, spans) for every row of ``versions`` (path, text, ...).

    ``ledger`` is a folder on shared storage that keeps what earlier scans found;
    it is created by the first one and only ever added to.  ``spans`` holds the
    findings of ``rules``, sorted by start, then in the rules' order.  A NULL
    text is an empty one.  Repeated rows are reported each; other columns are
    ignored.  Scans of one ledger must not run at the same time.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    addressed = versions.select("path", F.sha2(text, 256).alias("blob"), text.alias("text"))
    paths = saved(addressed.select("path", "blob"), "blobs")

    texts = addressed.select("blob", "text", wanted.alias("rules"))
    if path_exists(spark, ledger):
        # The ledger is asked by content address, so only texts that it lacks are moved.
        done = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        lacking = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("rules")
        unseen = paths.select("blob").distinct().join(done, "blob", "left").select("blob", lacking).where(F.size("rules") > 0)
        texts = texts.drop("rules").join(saved(unseen, "unseen-blobs"), "blob")
    unseen = texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    found = [
        F.when(F.array_contains("rules", r.key), find_spans(F.col("text"), r)).otherwise(F.array().cast(SPANS))
        for r in rules
    ]
    unseen.select("blob", "rules", F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)

    findings = (
        spark.read.schema(LEDGER).parquet(ledger)
        .select("blob", F.filter("spans", lambda s: F.array_contains(wanted, s["rule"])).alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    )
    ranked = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(wanted, s["rule"]).alias("rank"), s["rule"].alias("rule"), s["until"].alias("until")))
    ordered = F.transform(
        F.array_sort(ranked),
        lambda s: F.struct(F.substring_index(s["rule"], "@", 1).alias("kind"), s["start"].alias("start"), s["until"].alias("until")),
    )
    nothing = F.array().cast("array<struct<kind: string, start: int, until: int>>")
    return paths.join(findings.select("blob", ordered.alias("spans")), "blob", "left").select("path", "blob", F.coalesce("spans", nothing).alias("spans"))
