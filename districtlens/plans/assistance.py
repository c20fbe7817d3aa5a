"""Hand-kept sheets: beneficiaries, field updates and displacement.

Entries name one or more states in a comma list and optionally a district.
Preparation splits the list, and an entry given only by state becomes one row
per district of each listed state. Measures are copied to each district,
never divided, exactly as the dashboard expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.config import DEFAULT, SituationConfig
from districtlens.functions.aggregates import strict_max
from districtlens.functions.dates import month_start
from districtlens.functions.numbers import is_plain_number, plain_number, zero_to_null
from districtlens.functions.text import count_matches, split_items, strip_space
from districtlens.operators.hierarchy import expand_all_children, expand_missing_children
from districtlens.operators.joins import outer_merge
from districtlens.operators.reshape import split_to_rows
from districtlens.plans.areas import state_districts
from districtlens.plans.incidents import CURRENT_EVENTS_SQL
from districtlens.session import fresh_folder
from districtlens.sources.readers import read_sheet, read_table

ASSISTANCE_COLUMNS = ("entry_id", "ben_location_label", "ben_admin_1", "ben_admin_2", "ben_month",
                      "ben_month_str", "ben_planned", "ben_actual", "ben_modality", "ben_partner")
UPDATE_COLUMNS = ("update_id", "update_adm_1", "update_adm_2", "update_date", "update_category",
                  "update_title", "update_text")


# ---------------------------------------------------------------- beneficiaries

def clean_assistance(assistance: DataFrame) -> DataFrame:
    """Typed measures with the sheet's rules, before any split.

    ``ben_actual`` is read only when it is a plain number; 0 means "not
    reported" for both measures; rows without a label or without any measure
    are dropped; a missing actual figure then counts as 0 (planned stays null).
    """
    typed = assistance.withColumns({
        "ben_planned": zero_to_null(F.col("ben_planned").cast("double")),
        "ben_actual": zero_to_null(plain_number(F.col("ben_actual"))),
    })
    kept = typed.where(F.col("ben_location_label").isNotNull()
                       & (F.col("ben_planned").isNotNull() | F.col("ben_actual").isNotNull()))
    return kept.withColumn("ben_actual", F.coalesce(F.col("ben_actual"), F.lit(0.0)))


def _list_width(frame: DataFrame, col: str) -> Column:
    """Largest comma count of ``col`` over ``frame``, as a scalar subquery (null if any is null)."""
    return frame.agg(strict_max(count_matches(F.col(col), ",")).cast("int")).scalar()


def prepare_assistance_frame(assistance: DataFrame, areas: DataFrame, compat: bool = False) -> DataFrame:
    """Cleaned beneficiaries, one row per listed state and district.

    ``compat=True`` reproduces the original split width: only the first
    ``max(comma count, 1)`` states of each list are kept.
    """
    cleaned = clean_assistance(assistance)
    width = F.greatest(_list_width(cleaned, "ben_admin_1"), F.lit(1)) if compat else None
    items = split_to_rows(cleaned, "ben_admin_1", ",", strip=True, max_items=width)
    expanded = expand_missing_children(items, "ben_admin_1", "ben_admin_2", areas)
    return expanded.withColumn("ben_month", F.col("ben_month").cast("date")) \
        .select(*ASSISTANCE_COLUMNS)


def prepare_assistance(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Beneficiaries sheet cleaned and expanded to districts."""
    return prepare_assistance_frame(read_sheet(spark, root, "assistance", cfg), state_districts(spark, root, cfg))


def prepare_assistance_compat(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """As ``prepare_assistance``, keeping only as many states per list as the original split."""
    return prepare_assistance_frame(read_sheet(spark, root, "assistance", cfg),
                                    state_districts(spark, root, cfg), compat=True)


def state_list_items(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Every comma-separated piece of every state list, trimmed, with its position."""
    raw = read_sheet(spark, root, "assistance", cfg).select("entry_id", "ben_admin_1")
    items = split_to_rows(raw, "ben_admin_1", ",", strip=True, position_col="position")
    return items.select("entry_id", "position", F.col("ben_admin_1").alias("item"))


def max_state_list_width(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Largest comma count among the state lists that survive cleaning."""
    cleaned = clean_assistance(read_sheet(spark, root, "assistance", cfg))
    return cleaned.agg(strict_max(count_matches(F.col("ben_admin_1"), ",")).cast("int").alias("max_commas"))


def assistance_quarantine(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                          out: str | None = None) -> DataFrame:
    """Rows whose actual figure is text that is not a number, written to ``out`` and read back.

    The rows stay in the cleaned sheet with a null figure; this list reports them.
    """
    raw = read_sheet(spark, root, "assistance", cfg)
    bad = raw.where(F.col("ben_actual").isNotNull() & ~is_plain_number(F.col("ben_actual"))) \
        .select("entry_id", "ben_actual", F.lit("actual_not_numeric").alias("reason"))
    target = out or fresh_folder(spark, "assistance_quarantine")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def assistance_by_partner_month(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Planned and reached beneficiaries per partner, modality and month, each entry once."""
    cleaned = clean_assistance(read_sheet(spark, root, "assistance", cfg))
    return cleaned.groupBy("ben_partner", "ben_modality", F.col("ben_month").cast("date").alias("ben_month")) \
        .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("ben_planned").alias("planned"),
             F.sum("ben_actual").alias("actual"))


def assistance_gap_by_state(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Planned minus reached beneficiaries per listed state and month, before district expansion.

    Each cleaned sheet entry counts once for every state its list names (a
    state named twice in one list counts once; empty items are skipped), so
    the gap is not inflated by the number of districts a state has.
    ``gap`` is null where nothing planned is known.
    """
    cleaned = clean_assistance(read_sheet(spark, root, "assistance", cfg))
    states = F.filter(F.array_distinct(F.transform(split_items(F.col("ben_admin_1"), ","), strip_space)),
                      lambda s: s != F.lit(""))
    rows = cleaned.select(F.explode(states).alias("state"),
                          month_start(F.col("ben_month").cast("date")).alias("month"),
                          "ben_planned", "ben_actual")
    out = rows.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("ben_planned").alias("planned"),
        F.sum("ben_actual").alias("reached"))
    return out.withColumn("gap", F.col("planned") - F.col("reached"))


def assistance_coverage_ratio(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Share of planned beneficiaries reached per district and month."""
    rows = prepare_assistance(spark, root, cfg).where(
        F.col("ben_admin_2").isNotNull() & F.col("ben_month").isNotNull() & F.col("ben_planned").isNotNull())
    return rows.groupBy("ben_admin_2", "ben_month").agg(
        F.sum("ben_planned").alias("planned"), F.sum("ben_actual").alias("actual")) \
        .withColumn("coverage", F.try_divide(F.col("actual"), F.col("planned")))


def assistance_vs_incidents(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Assisted people next to incident counts per district and calendar month."""
    from districtlens.plans.incidents import _events

    ben = prepare_assistance(spark, root, cfg).where(
        F.col("ben_month").isNotNull() & F.col("ben_admin_2").isNotNull()) \
        .groupBy(F.col("ben_admin_2").alias("b_admin2"), month_start(F.col("ben_month")).alias("b_month")) \
        .agg(F.sum("ben_actual").alias("beneficiaries_actual"),
             F.sum("ben_planned").alias("beneficiaries_planned"))
    ev = _events(spark, root, cfg, "admin2", "event_date").where(F.col("admin2").isNotNull()) \
        .groupBy("admin2", month_start(F.col("event_date")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_events"))
    merged = outer_merge(ev, ben, [("admin2", "b_admin2"), ("month", "b_month")])
    return merged.select(
        "admin2", "month",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
        F.coalesce(F.col("beneficiaries_actual"), F.lit(0.0)).alias("beneficiaries_actual"),
        "beneficiaries_planned")


# ---------------------------------------------------------------- field updates

def prepare_field_updates_frame(updates: DataFrame, areas: DataFrame, compat: bool = False) -> DataFrame:
    """Updates split by state and expanded to districts, with a plain date.

    ``compat=True`` reproduces the original: list items keep their
    surrounding blanks and only the first ``max(comma count, 1)`` are kept.
    """
    width = F.greatest(_list_width(updates, "update_adm_1"), F.lit(1)) if compat else None
    items = split_to_rows(updates, "update_adm_1", ",", strip=not compat, max_items=width)
    expanded = expand_missing_children(items, "update_adm_1", "update_adm_2", areas)
    return expanded.withColumn("update_date", F.col("update_date").cast("date")).select(*UPDATE_COLUMNS)


def prepare_field_updates(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Field updates expanded to one row per district."""
    return prepare_field_updates_frame(read_sheet(spark, root, "field_updates", cfg),
                                       state_districts(spark, root, cfg))


def prepare_field_updates_compat(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """As ``prepare_field_updates`` with the original untrimmed, width-limited split."""
    return prepare_field_updates_frame(read_sheet(spark, root, "field_updates", cfg),
                                       state_districts(spark, root, cfg), compat=True)


def updates_by_district_category(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Distinct field updates per district, category and calendar month."""
    rows = prepare_field_updates(spark, root, cfg)
    return rows.groupBy("update_adm_2", "update_category", month_start(F.col("update_date")).alias("month")) \
        .agg(F.count_distinct("update_id").alias("n_updates"))


# ---------------------------------------------------------------- displacement

def expand_displacement_frame(displacement: DataFrame, areas: DataFrame) -> DataFrame:
    """Each state's displacement figures copied onto every district of the state."""
    out = expand_all_children(displacement, "displaced_adm1", areas, "displaced_adm2")
    # The sheet's zone-less timestamp is reported as a session-time-zone timestamp.
    return out.select("displaced_adm1", "displaced_adm2", "idp_total", "idp_new_month",
                      F.col("as_of").cast("timestamp").alias("as_of"), "source_org")


def expand_displacement(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    return expand_displacement_frame(read_sheet(spark, root, "displacement", cfg), state_districts(spark, root, cfg))


def displacement_vs_incidents(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Per state: displaced people, events and fatalities."""
    from districtlens.plans.incidents import _events

    ev = _events(spark, root, cfg, "admin1", "fatalities").where(F.col("admin1").isNotNull()).groupBy("admin1") \
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("fatalities"))
    disp = read_sheet(spark, root, "displacement", cfg).select("displaced_adm1", "idp_total")
    merged = outer_merge(ev, disp, [("admin1", "displaced_adm1")])
    return merged.select(F.col("admin1").alias("state"), "idp_total",
                         F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
                         "fatalities")




# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the jobs above return with the default
# settings; the tests compare each job with its statement.

_WS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _plain(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({_strip(expr)}, '{_NUMBER}') THEN CAST({_strip(expr)} AS DOUBLE) END"


_AREAS_SQL = "SELECT adm1_name, adm2_name FROM districts WHERE iso3 = 'XNV'"

CLEAN_ASSISTANCE_SQL = f"""
WITH typed AS (
  SELECT * REPLACE (nullif(CAST(ben_planned AS DOUBLE), 0) AS ben_planned,
                    nullif({_plain("ben_actual")}, 0) AS ben_actual)
  FROM assistance
)
SELECT * REPLACE (coalesce(ben_actual, 0) AS ben_actual) FROM typed
WHERE ben_location_label IS NOT NULL AND (ben_planned IS NOT NULL OR ben_actual IS NOT NULL)
"""


def _prepared_assistance_sql(width: str | None) -> str:
    parts = "string_split(ben_admin_1, ',')"
    if width is not None:
        parts = f"list_slice({parts}, 1, {width})"
    return f"""
WITH kept AS ({CLEAN_ASSISTANCE_SQL}),
items AS (
  SELECT * REPLACE ({_strip(f"unnest({parts})")} AS ben_admin_1) FROM kept WHERE ben_admin_1 IS NOT NULL
)
SELECT entry_id, ben_location_label, i.ben_admin_1, coalesce(i.ben_admin_2, d.adm2_name) AS ben_admin_2,
       CAST(ben_month AS DATE) AS ben_month, ben_month_str, ben_planned, ben_actual, ben_modality, ben_partner
FROM items i LEFT JOIN ({_AREAS_SQL}) d ON i.ben_admin_2 IS NULL AND d.adm1_name = i.ben_admin_1
WHERE i.ben_admin_2 IS NOT NULL OR d.adm2_name IS NOT NULL
"""


MAX_STATE_LIST_WIDTH_SQL = f"""
SELECT CASE WHEN count(ben_admin_1) = count(*)
            THEN CAST(max(length(ben_admin_1) - length(replace(ben_admin_1, ',', ''))) AS INTEGER) END AS max_commas
FROM ({CLEAN_ASSISTANCE_SQL})
"""

PREPARED_ASSISTANCE_SQL = _prepared_assistance_sql(None)
PREPARED_ASSISTANCE_COMPAT_SQL = _prepared_assistance_sql(
    f"greatest(({MAX_STATE_LIST_WIDTH_SQL}), 1)")

STATE_LIST_ITEMS_SQL = f"""
SELECT entry_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position,
       {_strip("unnest(parts)")} AS item
FROM (SELECT entry_id, string_split(ben_admin_1, ',') AS parts FROM assistance WHERE ben_admin_1 IS NOT NULL)
"""

ASSISTANCE_QUARANTINE_SQL = f"""
SELECT entry_id, ben_actual, 'actual_not_numeric' AS reason FROM assistance
WHERE ben_actual IS NOT NULL
  AND NOT regexp_full_match({_strip("ben_actual")}, '{_NUMBER}')
"""

ASSISTANCE_BY_PARTNER_MONTH_SQL = f"""
SELECT ben_partner, ben_modality, CAST(ben_month AS DATE) AS ben_month, count(*) AS n_entries,
       sum(ben_planned) AS planned, sum(ben_actual) AS actual
FROM ({CLEAN_ASSISTANCE_SQL}) GROUP BY ALL
"""

ASSISTANCE_GAP_BY_STATE_SQL = f"""
WITH items AS (
  SELECT DISTINCT entry_id, {_strip("unnest(string_split(ben_admin_1, ','))")} AS state,
         CAST(date_trunc('month', CAST(ben_month AS DATE)) AS DATE) AS month, ben_planned, ben_actual
  FROM ({CLEAN_ASSISTANCE_SQL}) WHERE ben_admin_1 IS NOT NULL
)
SELECT state, month, count(*) AS n_entries, sum(ben_planned) AS planned, sum(ben_actual) AS reached,
       sum(ben_planned) - sum(ben_actual) AS gap
FROM items WHERE state <> '' GROUP BY ALL
"""

ASSISTANCE_COVERAGE_RATIO_SQL = f"""
SELECT ben_admin_2, ben_month, sum(ben_planned) AS planned, sum(ben_actual) AS actual,
       sum(ben_actual) / sum(ben_planned) AS coverage
FROM ({PREPARED_ASSISTANCE_SQL})
WHERE ben_admin_2 IS NOT NULL AND ben_month IS NOT NULL AND ben_planned IS NOT NULL
GROUP BY ALL
"""


def _prepared_updates_sql(compat: bool) -> str:
    parts = "string_split(update_adm_1, ',')"
    item = f"unnest({parts})"
    if compat:
        width = ("greatest((SELECT max(length(update_adm_1) - length(replace(update_adm_1, ',', ''))) "
                 "FROM field_updates), 1)")
        item = f"unnest(list_slice({parts}, 1, {width}))"
    else:
        item = _strip(item)
    return f"""
WITH items AS (
  SELECT * REPLACE ({item} AS update_adm_1) FROM field_updates WHERE update_adm_1 IS NOT NULL
)
SELECT update_id, i.update_adm_1, coalesce(i.update_adm_2, d.adm2_name) AS update_adm_2,
       CAST(update_date AS DATE) AS update_date, update_category, update_title, update_text
FROM items i LEFT JOIN ({_AREAS_SQL}) d ON i.update_adm_2 IS NULL AND d.adm1_name = i.update_adm_1
WHERE i.update_adm_2 IS NOT NULL OR d.adm2_name IS NOT NULL
"""


PREPARED_FIELD_UPDATES_SQL = _prepared_updates_sql(False)
PREPARED_FIELD_UPDATES_COMPAT_SQL = _prepared_updates_sql(True)

UPDATES_BY_DISTRICT_CATEGORY_SQL = f"""
SELECT update_adm_2, update_category, CAST(date_trunc('month', update_date) AS DATE) AS month,
       count(DISTINCT update_id) AS n_updates
FROM ({PREPARED_FIELD_UPDATES_SQL}) GROUP BY ALL
"""

EXPANDED_DISPLACEMENT_SQL = f"""
SELECT displaced_adm1, d.adm2_name AS displaced_adm2, idp_total, idp_new_month, as_of, source_org
FROM displacement x JOIN ({_AREAS_SQL}) d ON d.adm1_name = x.displaced_adm1
"""

ASSISTANCE_VS_INCIDENTS_SQL = f"""
WITH b AS (
  SELECT ben_admin_2 AS admin2, CAST(date_trunc('month', ben_month) AS DATE) AS month,
         sum(ben_actual) AS beneficiaries_actual, sum(ben_planned) AS beneficiaries_planned
  FROM ({PREPARED_ASSISTANCE_SQL}) WHERE ben_month IS NOT NULL AND ben_admin_2 IS NOT NULL GROUP BY ALL
), e AS (
  SELECT admin2, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n_events
  FROM ({CURRENT_EVENTS_SQL}) WHERE admin2 IS NOT NULL GROUP BY ALL
)
SELECT coalesce(e.admin2, b.admin2) AS admin2, coalesce(e.month, b.month) AS month,
       coalesce(e.n_events, 0) AS n_events, coalesce(b.beneficiaries_actual, 0) AS beneficiaries_actual,
       b.beneficiaries_planned
FROM e FULL OUTER JOIN b ON e.admin2 = b.admin2 AND e.month = b.month
"""

DISPLACEMENT_VS_INCIDENTS_SQL = f"""
WITH e AS (
  SELECT admin1, count(*) AS n_events, CAST(sum(fatalities) AS BIGINT) AS fatalities
  FROM ({CURRENT_EVENTS_SQL}) WHERE admin1 IS NOT NULL GROUP BY admin1
)
SELECT coalesce(e.admin1, d.displaced_adm1) AS state, d.idp_total, coalesce(e.n_events, 0) AS n_events, e.fatalities
FROM e FULL OUTER JOIN displacement d ON e.admin1 = d.displaced_adm1
"""
