"""Exposure windows around each birth and parental events inside them.

Each child (first received copy) with a valid conception and birth date gets
three inclusive windows: the year before conception, the pregnancy, and the
first two postnatal years. A parent's hospital events are counted inside each
of their child's windows. Events are first reduced to one row per (parent, day)
with a multiplicity, then to one row per parent holding its days. Each child and
role is joined to that row, and its windows are counted from the days it holds.
Children of unknown parents skip the join, and hot parents are split into salted
buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import valid_date
from cohortspark.operators.dedupe import rows_with_repeated_key

ROLES = ("mother", "father")
ROLE_KEY = {"mother": "mother_id", "father": "father_id"}
ROLE_PREFIX = {"mother": "maternal", "father": "paternal"}
WINDOWS = ("preconception", "pregnancy", "postnatal_0_2")

LONG_COLUMNS = ["child_id", "family_id", "parent_id", "parent_role", "window", "window_start",
                "window_end", "event_count", "binary_exposure", "first_event_date"]


@dataclass(frozen=True)
class WindowSpec:
    """Offsets in days of the three windows.

    Preconception runs from conception - ``preconception_days`` to conception - 1,
    pregnancy from conception to birth, and the postnatal window from birth + 1
    to birth + ``postnatal_days``.
    """

    preconception_days: int = 365
    postnatal_days: int = 730


DEFAULT_WINDOWS = WindowSpec()


def wide_prefix(role: str, window: str) -> str:
    """Column prefix of a role and window in the wide table."""
    if role == "father" and window == "pregnancy":
        return "paternal_pregnancy_window"
    return f"{ROLE_PREFIX[role]}_{window}"


def wide_columns() -> list[tuple[str, str, str, str]]:
    """(role, window, measure, column) for the eighteen wide measures, in order."""
    out = []
    for role in ROLES:
        for window in WINDOWS:
            p = wide_prefix(role, window)
            out += [(role, window, "binary_exposure", f"{p}_exposure"),
                    (role, window, "event_count", f"{p}_event_count"),
                    (role, window, "first_event_date", f"{p}_first_event_date")]
    return out


CHILD_COLUMNS = ["child_id", "family_id", "mother_id", "father_id", "birth_date", "conception_date"]


def flag_columns() -> list[tuple[str, str, str]]:
    """(role, window, column) of the six 0/1 exposure flags of :func:`exposure_wide`."""
    return [(role, window, name) for role, window, measure, name in wide_columns() if measure == "binary_exposure"]


def _window_structs(birth: Column, conception: Column, spec: WindowSpec) -> list[Column]:
    return [
        F.struct(F.lit("preconception").alias("window"),
                 F.date_sub(conception, spec.preconception_days).alias("window_start"),
                 F.date_sub(conception, 1).alias("window_end")),
        F.struct(F.lit("pregnancy").alias("window"), conception.alias("window_start"),
                 birth.alias("window_end")),
        F.struct(F.lit("postnatal_0_2").alias("window"), F.date_add(birth, 1).alias("window_start"),
                 F.date_add(birth, spec.postnatal_days).alias("window_end")),
    ]


def _anchored(children: DataFrame, on_invalid: str) -> DataFrame:
    birth, conception = valid_date("birth_date"), valid_date("conception_date")
    ok = birth.isNotNull() & conception.isNotNull() & (conception <= birth)
    if on_invalid == "raise":
        guard = F.when(~ok, F.raise_error(F.concat(F.lit("invalid anchor dates for child "),
                                                   F.coalesce(F.col("child_id"), F.lit("?")))))
        return children.filter(guard.isNull()).withColumns({"_birth": birth, "_conception": conception})
    if on_invalid != "skip":
        raise ValueError("on_invalid must be 'skip' or 'raise'")
    return children.withColumns({"_birth": birth, "_conception": conception}).filter(ok)


def window_bounds(children: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                  on_invalid: str = "skip") -> DataFrame:
    """Three inclusive windows per child with valid anchor dates.

    ``children`` must hold one row per child. Children whose dates do not parse,
    or whose conception is after birth, get no rows (``on_invalid='raise'`` fails instead).
    """
    a = _anchored(children, on_invalid)
    return a.select("child_id", F.inline(F.array(*_window_structs(F.col("_birth"), F.col("_conception"), spec))))


def child_parent_links(children: DataFrame) -> DataFrame:
    """One row per child and parent role, the parent key taken from the role's column."""
    return children.select(
        "child_id", "family_id",
        F.inline(F.array(*[F.struct(F.lit(r).alias("parent_role"), F.col(ROLE_KEY[r]).alias("parent_id"))
                           for r in ROLES])))


def child_windows(children: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                  on_invalid: str = "skip") -> DataFrame:
    """Six rows per child with windows: each window for each parent role."""
    a = _anchored(children, on_invalid)
    wins = _window_structs(F.col("_birth"), F.col("_conception"), spec)
    rows = [F.struct(F.col(ROLE_KEY[r]).alias("parent_id"), F.lit(r).alias("parent_role"),
                     w.getField("window").alias("window"), w.getField("window_start").alias("window_start"),
                     w.getField("window_end").alias("window_end"))
            for r in ROLES for w in wins]
    return a.select("child_id", "family_id", F.inline(F.array(*rows)))


def event_days(events: DataFrame, *kinds: str) -> DataFrame:
    """Parental events with a valid date, reduced to (parent_id, event_day, n_events), apart for each value of ``kinds``."""
    return (events.select("parent_id", valid_date("event_date").alias("event_day"), *kinds)
            .filter(F.col("event_day").isNotNull())
            .groupBy("parent_id", "event_day", *kinds).agg(F.count(F.lit(1)).alias("n_events")))


def _parent_salts(links: DataFrame, hot_parent_windows: int) -> DataFrame:
    """Parents with more than ``hot_parent_windows`` windows and how many buckets to split them into.

    A map-side combined count per parent, so a hot parent never funnels raw rows
    into one task. At most (windows / ``hot_parent_windows``) rows come out, which
    is the size bound that makes broadcasting this table safe.
    """
    return (links.groupBy("parent_id").agg((F.count(F.lit(1)) * len(WINDOWS)).alias("_n"))
            .filter(F.col("_n") > hot_parent_windows)
            .select("parent_id", F.ceil(F.col("_n") / F.lit(hot_parent_windows)).cast("int").alias("_salts")))


def _windows_with_days(children: DataFrame, days: DataFrame, spec: WindowSpec, on_invalid: str,
                       hot_parent_windows: int) -> DataFrame:
    """Every window of each child and role with ``_inside``: those of its parent's ``days`` that lie in it.

    ``days`` has a ``parent_id``, an ``event_day`` and what is to be known of that day.
    """
    if hot_parent_windows < 1:
        raise ValueError("hot_parent_windows must be positive")
    links = _anchored(children, on_invalid).select(
        "child_id", "family_id", "_birth", "_conception",
        F.inline(F.array(*[F.struct(F.col(ROLE_KEY[r]).alias("parent_id"), F.lit(r).alias("parent_role")) for r in ROLES])))
    keyed = links.filter(F.col("parent_id").isNotNull())
    salts = F.broadcast(_parent_salts(keyed, hot_parent_windows))
    n_salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted = (keyed.join(salts, "parent_id", "left")
              .withColumn("_salt", F.pmod(F.xxhash64("child_id", "parent_role"), n_salts).cast("int")).drop("_salts"))
    known = F.struct(*[c for c in days.columns if c != "parent_id"])
    held = (days.groupBy("parent_id").agg(F.collect_list(known).alias("_days")).join(salts, "parent_id", "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))).drop("_salts"))
    met = salted.join(held, ["parent_id", "_salt"], "left").drop("_salt").unionByName(
        links.filter(F.col("parent_id").isNull()), allowMissingColumns=True)
    windows = met.select("child_id", "family_id", "parent_id", "parent_role", "_days",
                         F.inline(F.array(*_window_structs(F.col("_birth"), F.col("_conception"), spec))))
    inside = F.filter("_days", lambda d: d["event_day"].between(F.col("window_start"), F.col("window_end")))
    return windows.withColumn("_inside", inside).drop("_days")


def _n_events(days: Column) -> Column:
    return F.coalesce(F.aggregate(days, F.lit(0).cast("bigint"), lambda n, d: n + d["n_events"]), F.lit(0)).cast("bigint")


def exposure_long(children: DataFrame, events: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                  on_invalid: str = "skip", hot_parent_windows: int = 100_000) -> DataFrame:
    """Event count, 0/1 flag and first event date per child, parent role and window.

    ``children`` holds one row per child. Every event row counts, repeats included;
    one event can count for several children sharing a parent.

    Each child and role meets its parent's event days as one row, and the windows
    are counted from them there, so nothing is grouped after the join. Children
    without a parent key skip the join. A parent with more than
    ``hot_parent_windows`` windows (a placeholder key, say) has its children spread
    over several buckets by a hash, and its event days, at most one a calendar day,
    are copied into each bucket, so no single task counts a hot parent alone.
    """
    windows = _windows_with_days(children, event_days(events), spec, on_invalid, hot_parent_windows)
    first = F.array_min(F.transform("_inside", lambda d: d["event_day"]))
    return (windows.withColumns({"event_count": _n_events(F.col("_inside")), "first_event_date": first})
            .withColumn("binary_exposure", (F.col("event_count") > 0).cast("int")).select(*LONG_COLUMNS))


def exposure_wide(children: DataFrame, long: DataFrame) -> DataFrame:
    """One row per child with eighteen role-window measures; all null without windows."""
    aggs = []
    for role, window, measure, name in wide_columns():
        hit = (F.col("parent_role") == role) & (F.col("window") == window)
        aggs.append(F.max(F.when(hit, F.col(measure))).alias(name))
    pivot = long.groupBy("child_id").agg(*aggs)
    return children.select("child_id", "family_id").join(pivot, "child_id", "left")


def any_parent_exposure(wide: DataFrame) -> DataFrame:
    """Per child and window, the larger of the two parents' flags."""
    return wide.select(
        "child_id",
        *[F.greatest(F.col(f"{wide_prefix('mother', w)}_exposure"),
                     F.col(f"{wide_prefix('father', w)}_exposure")).alias(f"any_parent_{w}_exposure")
          for w in WINDOWS])


def family_discordance(wide: DataFrame, exposure: str = "maternal_pregnancy_exposure") -> DataFrame:
    """Per non-null family: children, distinct non-null exposure levels, multi-child and discordant flags.

    A grouped aggregate (combined map-side), so a large family never funnels
    whole into one task; the level set is bounded by the flag's values.
    """
    fam = (wide.filter(F.col("family_id").isNotNull()).groupBy("family_id")
           .agg(F.count(F.lit(1)).alias("sibling_count"),
                F.size(F.collect_set(exposure)).cast("bigint").alias("exposure_levels")))
    multi = F.col("sibling_count") >= 2
    return fam.select("family_id", "sibling_count", "exposure_levels", multi.alias("multi_child_family"),
                      (multi & (F.col("exposure_levels") >= 2)).alias("maternal_pregnancy_discordant_family"))


def sibling_discordance(wide: DataFrame, exposure: str = "maternal_pregnancy_exposure") -> DataFrame:
    """Family size and exposure discordance per child.

    Families are exact non-null ``family_id`` values; the family facts of
    :func:`family_discordance` are joined back to each child.
    """
    out = wide.select("child_id", "family_id", exposure).join(family_discordance(wide, exposure), "family_id", "left")
    return out.select("child_id", "family_id", exposure, "sibling_count", "exposure_levels", "multi_child_family",
                      "maternal_pregnancy_discordant_family")


def exposure_duplicates(long: DataFrame) -> DataFrame:
    """Exposure rows whose (child, parent, window) occurs more than once."""
    return rows_with_repeated_key(long, ["child_id", "parent_id", "window"], null_safe=True)


def exposure_prevalence(long: DataFrame, *kinds: str) -> DataFrame:
    """Share of children exposed and total events by parent role, window and any ``kinds`` of events."""
    return (long.groupBy("parent_role", "window", *kinds)
            .agg(F.count(F.lit(1)).alias("n_children"),
                 F.count_if(F.col("binary_exposure") == 1).alias("exposed_children"),
                 F.sum("event_count").cast("bigint").alias("total_events"))
            .select("parent_role", "window", *kinds, "n_children", "exposed_children",
                    (F.col("exposed_children") / F.col("n_children")).alias("prevalence"),
                    "total_events"))


SEVERITIES = ("mild", "moderate", "severe", "uncoded")


def exposure_by_severity(children: DataFrame, events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Exposure prevalence for the events of each reviewed severity; ``children`` holds one row a child.

    An event takes the severity of its latest review. Events without a review, or
    with a word that is no severity, are uncoded. Every severity has a row for
    each role and window, so a child can count under several. The windows meet their
    parents' events once and are counted for all severities there.
    """
    latest = reviews.groupBy("event_id").agg(
        F.max_by(F.lower(F.trim("reviewed_severity")), F.struct("record_created_at", "severity_code_id")).alias("_s"))
    known = F.col("_s").isin(*SEVERITIES[:-1])
    coded = events.join(latest, "event_id", "left").withColumn("_s", F.when(known, F.col("_s")).otherwise("uncoded"))
    windows = _windows_with_days(children, event_days(coded, "_s"), DEFAULT_WINDOWS, "skip", 100_000)

    def count(severity: str) -> Column:
        of_it = F.filter("_inside", lambda d: d["_s"] == severity)
        return F.struct(F.lit(severity).alias("severity"), _n_events(of_it).alias("event_count"))

    rows = windows.select("parent_role", "window", F.inline(F.array(*[count(s) for s in SEVERITIES])))
    return exposure_prevalence(rows.withColumn("binary_exposure", (F.col("event_count") > 0).cast("int")), "severity")


def family_timeline(long: DataFrame, discordance: DataFrame) -> DataFrame:
    """Exposure rows of the discordant family with the least family id.

    The chosen id is a one-row global aggregate, so broadcasting it is size-bounded.
    """
    pick = (discordance.filter(F.col("maternal_pregnancy_discordant_family"))
            .agg(F.min("family_id").alias("family_id")).filter(F.col("family_id").isNotNull()))
    return long.join(F.broadcast(pick), "family_id", "left_semi").select(*LONG_COLUMNS)


def episode_sequence(events: DataFrame) -> DataFrame:
    """Number each parent's validly dated events 1, 2, ... by date, then event id.

    Rank = rows of the parent on earlier days + position within the day. The day
    offsets come from a window over per-(parent, day) counts, which is bounded by
    the number of calendar days per parent; the position within a day is a window
    over that (parent, day) only.
    """
    ev = (events.select("parent_id", "event_id", valid_date("event_date").alias("event_date"))
          .filter(F.col("event_date").isNotNull()))
    days = ev.groupBy("parent_id", "event_date").agg(F.count(F.lit(1)).alias("_n"))
    by_day = (days.withColumn("_offset", F.sum("_n").over(
        Window.partitionBy("parent_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)))
        .select("parent_id", "event_date", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    within = F.row_number().over(Window.partitionBy("parent_id", "event_date").orderBy("event_id"))
    return (ev.withColumn("_pos", within).join(by_day, ["parent_id", "event_date"])
            .select("parent_id", (F.col("_offset") + F.col("_pos")).cast("int").alias("episode_sequence"),
                    "event_id", "event_date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def event_arrival_lag(events: DataFrame, late_days: int = 365) -> DataFrame:
    """Per event year: events, events stored more than ``late_days`` after the event, lag median and max."""
    d = valid_date("event_date")
    lag = F.datediff(utc_date(F.col("record_created_at")), d)
    ev = events.select(d.alias("_d"), lag.alias("lag_days")).filter(F.col("_d").isNotNull())
    return (ev.groupBy(F.year("_d").alias("event_year"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("lag_days") > late_days).alias("n_late"),
                 F.median("lag_days").cast("double").alias("median_lag_days"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


EXPOSURE_WIDE_SCHEMA = T.StructType(
    [T.StructField("child_id", T.StringType()), T.StructField("family_id", T.StringType())]
    + [T.StructField(name, {"binary_exposure": T.IntegerType(), "event_count": T.LongType(),
                            "first_event_date": T.DateType()}[m]) for _, _, m, name in wide_columns()])
