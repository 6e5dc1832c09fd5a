"""Planted faults: corrupt copies of the source tables and check the audit finds them.

For 21 rules, three targets each are chosen by a seeded hash of their key
among rows that do not already break the rule (and that no other planted
fault touches). Each table is read once for all its rules: only keys with a low
hash are looked at, however large the table, and a ranking within each rule
brings a few dozen candidates to the driver, which takes the first that are free. The
changes are applied as literal CASE expressions on those keys, one pass per
table; repeated rows are added with a union. The manifest records every
change so the audit's recall can be measured.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import exact_in, valid_date
from cohortspark.operators.dedupe import STAMP, first_copy
from cohortspark.operators.models import low_hash, seeded_hash
from cohortspark.sources.schemas import ASSESSMENT_AGES, PARENT_ROLES, REGION_CODES, SOURCE_TABLES

MANIFEST_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [
    "corruption_id", "table", "record_id", "field", "original_value", "corrupted_value", "expected_rule_id",
    "description"]])

PLANTED_RULES = ["FAM001", "FAM002", "PAR001", "PAR002", "KEY001", "KEY002", "KEY003", "KEY004", "CH001", "CH002",
                 "CH003", "CH004", "CHR001", "SIB001", "EVT001", "EDU001", "EDU002", "EDU003", "EDU004", "OUT001",
                 "OUT002"]

KEYS = {"families": "family_id", "parents": "parent_id", "children_births": "child_id",
        "parental_mh_events": "event_id", "education_assessments": "assessment_id",
        "offspring_outcomes": "outcome_event_id"}


@dataclass
class Plan:
    """Planned cell changes and row copies per table, and the manifest rows."""

    changes: dict = field(default_factory=lambda: defaultdict(lambda: defaultdict(dict)))
    copies: dict = field(default_factory=lambda: defaultdict(list))
    manifest: list = field(default_factory=list)
    used: dict = field(default_factory=lambda: defaultdict(set))

    def change(self, rule: str, table: str, key: str, column: str, old, new, what: str) -> None:
        self.changes[table][column][key] = new
        self.used[table].add(key)
        self._record(rule, table, key, column, old, new, what)

    def copy(self, rule: str, table: str, key: str, what: str) -> None:
        self.copies[table].append(key)
        self.used[table].add(key)
        self._record(rule, table, key, KEYS[table], key, key, what)

    def _record(self, rule, table, key, column, old, new, what) -> None:
        n = sum(1 for m in self.manifest if m[6] == rule) + 1
        self.manifest.append((f"{rule}-{n}", table, key, column, None if old is None else str(old),
                              None if new is None else str(new), rule, what))


def _unique_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select(key)


def _once(some: DataFrame, key: str) -> DataFrame:
    """Of a few rows those whose key no other row has, found in one pass."""
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    return some.withColumn("_copies", copies).where((F.col("_copies") == 1) & F.col(key).isNotNull()).drop("_copies")


#: Planted faults of each rule.
TARGETS = 3


class Candidates:
    """For each rule of a table the rows that could be made to break it, by a seeded hash of their key.

    A rule brings as many rows as all rules together can use up, so enough are left
    for each whatever the others take.

    ``rows`` turns rows of the table into those that the rules are asked about; it
    is given all copies of a key or none. As the least hashes win, it is given only
    keys whose hash is in a low part of the range, a wider part if a rule finds too few.
    """

    def __init__(self, table: DataFrame, key: str, seed: int, rules: dict[str, Column], spare: int = 0,
                 rows: Callable[[DataFrame], DataFrame] = lambda table: table, size: int | None = None):
        named = F.filter(F.array(*[F.when(able, F.lit(rule)) for rule, able in rules.items()]), lambda r: r.isNotNull())
        order = Window.partitionBy("_rule").orderBy(seeded_hash(seed, F.col("_rule"), F.col(key)), key)
        most = TARGETS * len(rules) + spare
        self.key, self.size = key, table.count() if size is None else size
        share = 64 * most / max(self.size, 1)
        while True:
            low = lambda rule: low_hash(share, seed, rule, F.col(key)) if share < 1 else F.lit(True)
            near = table.where(reduce(or_, [low(F.lit(rule)) for rule in rules]))
            able = rows(near).withColumn("_rule", F.explode(named)).where(low(F.col("_rule")))
            ranked = able.withColumn("_place", F.row_number().over(order))
            self.rows = defaultdict(list)
            for r in sorted(ranked.where(F.col("_place") <= most).collect(), key=lambda r: r["_place"]):
                self.rows[r["_rule"]].append(r)
            if share >= 1 or all(len(self.rows[rule]) == most for rule in rules):
                break
            share *= 16

    def take(self, rule: str, used: set, unless: Callable[[Row], bool] = lambda row: False) -> list[Row]:
        """The rule's first rows whose keys are not ``used``."""
        return [r for r in self.rows[rule] if r[self.key] not in used and not unless(r)][:TARGETS]


def _earlier(day: date, days: int) -> str:
    return (day - timedelta(days=days)).isoformat()


def _plan_families(plan: Plan, families: DataFrame, seed: int) -> None:
    found = Candidates(families, "family_id", seed, {
        "FAM001": exact_in("region_code", REGION_CODES), "FAM002": F.col("socioeconomic_quintile").between(1, 5)})
    used = plan.used["families"]
    for r in found.take("FAM001", used):
        plan.change("FAM001", "families", r["family_id"], "region_code", r["region_code"], "REGION_Z",
                    "region set to a code outside the list")
    for r in found.take("FAM002", used):
        plan.change("FAM002", "families", r["family_id"], "socioeconomic_quintile", r["socioeconomic_quintile"], None,
                    "quintile set to null")


def _plan_parents(plan: Plan, parents: DataFrame, seed: int) -> None:
    mothers, fathers = (F.count_if(F.col("parent_role") == role) for role in PARENT_ROLES)
    pairs = parents.groupBy("family_id").agg(((mothers == 1) & (fathers == 1)).alias("_pair"))
    found = Candidates(parents, "parent_id", seed, {
        "PAR002": F.col("_pair") & (F.col("parent_role") == "father"), "PAR001": exact_in("parent_role", PARENT_ROLES)},
        rows=lambda some: some.join(pairs, "family_id", "left"))
    used = plan.used["parents"]
    second = found.take("PAR002", used)
    for r in second:
        plan.change("PAR002", "parents", r["parent_id"], "parent_role", r["parent_role"], "mother",
                    "father relabelled mother, so the family has two mothers")
    families = {r["family_id"] for r in second}
    for r in found.take("PAR001", used, lambda r: r["family_id"] in families):
        plan.change("PAR001", "parents", r["parent_id"], "parent_role", r["parent_role"], None, "role set to null")


def _plan_children(plan: Plan, children: DataFrame, families: DataFrame, parents: DataFrame, seed: int) -> None:
    """Only children whose id is unique are changed, taken as their one row."""
    name = "children_births"
    theirs = parents.groupBy("parent_id").agg(F.min("family_id").alias("_family"))
    of = lambda role: theirs.select(F.col("parent_id").alias(f"{role}_id"), F.col("_family").alias(f"_{role}_family"))
    known = families.select("family_id").distinct().withColumn("_known", F.lit(True))

    def rows(some: DataFrame) -> DataFrame:
        linked = _once(some, "child_id").join(known, "family_id", "left").join(of("mother"), "mother_id", "left")
        return linked.join(of("father"), "father_id", "left").withColumn("_birth", birth)

    linked = (F.col("_known") & (F.col("_mother_family") == F.col("family_id")) & (F.col("_father_family") == F.col("family_id"))
              & (F.col("mother_id") != F.col("father_id")))
    birth, conception = valid_date("birth_date"), valid_date("conception_date")
    found = Candidates(children, "child_id", seed, {
        "KEY001": F.lit(True), **{rule: linked for rule in ("KEY002", "CH001", "CH002", "CH003", "CH003-donor", "CH004")},
        "CHR001": linked & (conception <= birth)}, rows=rows)
    used = plan.used[name]
    for r in found.take("KEY001", used):
        plan.copy("KEY001", name, r["child_id"], "child row sent twice")
    for r in found.take("KEY002", used):
        plan.change("KEY002", name, r["child_id"], "family_id", r["family_id"], None, "family key removed")
    for rule, column, prefix in (("CH001", "mother_id", "M"), ("CH002", "father_id", "P")):
        for n, r in enumerate(found.take(rule, used), 1):
            plan.change(rule, name, r["child_id"], column, r[column], f"{prefix}-ORPHAN{n:04d}", f"{column} replaced by an unknown key")
    targets = found.take("CH003", used)
    theirs = {r["family_id"] for r in targets}
    for r, donor in zip(targets, found.take("CH003-donor", set(), lambda r: r["family_id"] in theirs)):
        plan.change("CH003", name, r["child_id"], "mother_id", r["mother_id"], donor["mother_id"], "mother key borrowed from another family")
    for r in found.take("CH004", used):
        plan.change("CH004", name, r["child_id"], "father_id", r["father_id"], r["mother_id"], "father key copied from mother")
    for r in found.take("CHR001", used):
        plan.change("CHR001", name, r["child_id"], "conception_date", r["conception_date"], _earlier(r["_birth"], -30),
                    "conception moved to 30 days after birth")
    # Families that any of these faults touches are skipped, so the copied order stays a repeat.
    touched = {r["family_id"] for rows in found.rows.values() for r in rows if r["child_id"] in used}
    child = F.struct("birth_order", "child_id")
    once = children.join(_unique_keys(children, "child_id"), "child_id", "left_semi")
    orders = (once.where(F.col("family_id").isNotNull() & ~F.col("multiple_birth")).groupBy("family_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("birth_order").alias("_d"), F.min(child).alias("_first"),
                   F.max(child).alias("_last")))
    free = Candidates(orders, "family_id", seed, {"SIB001": (F.col("_n") >= 2) & (F.col("_n") == F.col("_d"))}, spare=len(touched),
                      size=found.size)
    for r in free.take("SIB001", touched):
        plan.change("SIB001", name, r["_last"]["child_id"], "birth_order", r["_last"]["birth_order"], r["_first"]["birth_order"],
                    "birth order copied from an older sibling")


def _plan_events(plan: Plan, events: DataFrame, seed: int) -> None:
    name = "parental_mh_events"
    found = Candidates(events, "event_id", seed, {"KEY003": F.lit(True), "EVT001": valid_date("event_date").isNotNull()},
                       rows=lambda some: _once(some, "event_id"))
    for r in found.take("KEY003", plan.used[name]):
        plan.copy("KEY003", name, r["event_id"], "event row sent twice")
    for r in found.take("EVT001", plan.used[name]):
        plan.change("EVT001", name, r["event_id"], "event_date", r["event_date"], "not-a-date",
                    "event date replaced by text that is not a date")


def _plan_assessments(plan: Plan, assessments: DataFrame, seed: int) -> None:
    name, key = "education_assessments", "assessment_id"
    scored = (F.col("assessment_status") == "observed") & F.col("standardised_score").between(-4, 4)
    found = Candidates(assessments, key, seed, {"KEY004": F.lit(True), "EDU001": exact_in("assessment_age_years", ASSESSMENT_AGES),
                                         "EDU002": scored, "EDU003": scored, "EDU004": scored},
                       rows=lambda some: _once(some, key))
    for r in found.take("KEY004", plan.used[name]):
        plan.copy("KEY004", name, r[key], "assessment row sent twice")
    for rule, column, new, what in (
            ("EDU001", "assessment_age_years", 9, "age set to an unscheduled age"),
            ("EDU002", "standardised_score", None, "score removed from an observed sitting"),
            ("EDU003", "assessment_status", "missing", "scored sitting marked missing"),
            ("EDU004", "standardised_score", 9.5, "score set outside the plausible range")):
        for r in found.take(rule, plan.used[name]):
            plan.change(rule, name, r[key], column, r[column], new, what)


def _plan_outcomes(plan: Plan, outcomes: DataFrame, children: DataFrame, seed: int) -> None:
    """Observed events of children with a valid birth date."""
    name, key = "offspring_outcomes", "outcome_event_id"
    births = first_copy(children.select("child_id", "birth_date", STAMP)).select("child_id", valid_date("birth_date").alias("_birth"))
    dated = F.col("event_observed") & valid_date("event_date").isNotNull() & F.col("_birth").isNotNull()
    found = Candidates(outcomes, key, seed, {"OUT001": dated, "OUT002": dated},
                       rows=lambda some: some.join(births, "child_id"))
    for r in found.take("OUT001", plan.used[name]):
        plan.change("OUT001", name, r[key], "event_date", r["event_date"], _earlier(r["_birth"], 30), "event dated 30 days before birth")
    for r in found.take("OUT002", plan.used[name]):
        plan.change("OUT002", name, r[key], "event_observed", r["event_observed"], False,
                    "observed flag cleared although the event is dated")


def plan_faults(tables, seed: int = 20260715) -> Plan:
    """Choose three targets per rule and the change that plants each fault."""
    plan = Plan()
    _plan_families(plan, tables["families"], seed)
    _plan_parents(plan, tables["parents"], seed)
    _plan_children(plan, tables["children_births"], tables["families"], tables["parents"], seed)
    _plan_events(plan, tables["parental_mh_events"], seed)
    _plan_assessments(plan, tables["education_assessments"], seed)
    _plan_outcomes(plan, tables["offspring_outcomes"], tables["children_births"], seed)
    return plan


def _apply(df: DataFrame, key: str, changes: dict, copies: list) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c: Column = F.col(f.name)
        if f.name in changes:
            expr = None
            for k, v in changes[f.name].items():
                lit = F.lit(v).cast(f.dataType) if v is not None else F.lit(None).cast(f.dataType)
                expr = F.when(F.col(key) == k, lit) if expr is None else expr.when(F.col(key) == k, lit)
            c = expr.otherwise(c)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    if copies:
        out = out.unionByName(df.filter(F.col(key).isin(copies)))
    return out


def corrupt(tables, plan: Plan) -> dict[str, DataFrame]:
    """Corrupted copies of the six tables (lazy); the originals are not touched."""
    return {t: _apply(tables[t], KEYS[t], plan.changes.get(t, {}), plan.copies.get(t, [])) for t in SOURCE_TABLES}


def manifest_frame(spark: SparkSession, plan: Plan) -> DataFrame:
    return spark.createDataFrame(plan.manifest, MANIFEST_SCHEMA)


def fault_detection(manifest: DataFrame, audit: DataFrame) -> DataFrame:
    """Per planted rule: faults planted, faults the audit reported under that rule and record, recall."""
    found = audit.select(F.col("rule_id").alias("expected_rule_id"), "record_id").distinct()
    m = manifest.join(found.withColumn("_found", F.lit(True)), ["expected_rule_id", "record_id"], "left")
    return (m.groupBy("expected_rule_id").agg(F.count(F.lit(1)).alias("planted"),
                                              F.count_if(F.coalesce(F.col("_found"), F.lit(False))).alias("found"))
            .withColumn("recall", F.col("found") / F.col("planted")))
