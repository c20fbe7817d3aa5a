"""Funding: pipeline extracts, the alternative export, contributions and forecasts.

The pipeline export stacks several extracts (one every two weeks) of the same
budget lines. Dates are day/month/year text. Funding status for an extract is
the requirement and shortfall per commodity, modality and month under two
plans, each plain and ``_fcr``, plus the funded amount (requirement minus
shortfall). Sums follow the spreadsheet rule: one unknown part makes the
total unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtlens.config import COMPAT_SERIAL_ORIGIN, DEFAULT, SituationConfig
from districtlens.functions.aggregates import strict_sum
from districtlens.functions.dates import day_first_date, month_start, spreadsheet_day
from districtlens.functions.text import recode, strip_space
from districtlens.operators.joins import outer_merge
from districtlens.operators.ranking import rank_by
from districtlens.operators.stacking import stack
from districtlens.session import fresh_folder
from districtlens.sources.readers import read_export
from districtlens.sources.schemas import EXTRACT_MEASURES

# Output measure name for each pipeline measure, in output order.
STATUS_MEASURES = {
    "nbp_total_fcr": "requirements_project_plan_resourcing_fcr",
    "nbp_shortfall_fcr": "shortfalls_project_plan_resourcing_fcr",
    "nbp_total": "requirements_project_plan_resourcing",
    "nbp_shortfall": "shortfalls_project_plan_resourcing",
    "ip_total_fcr": "requirements_implementation_plan_resourcing_fcr",
    "ip_shortfall_fcr": "shortfalls_implementation_plan_resourcing_fcr",
    "ip_total": "requirements_implementation_plan_resourcing",
    "ip_shortfall": "shortfalls_implementation_plan_resourcing",
}
# The alternative export names the plans nb_plan and impl_plan.
ALT_MEASURES = dict(zip(STATUS_MEASURES, EXTRACT_MEASURES))
FUNDED = {
    "nbp_funded_fcr": ("nbp_total_fcr", "nbp_shortfall_fcr"),
    "nbp_funded": ("nbp_total", "nbp_shortfall"),
    "ip_funded_fcr": ("ip_total_fcr", "ip_shortfall_fcr"),
    "ip_funded": ("ip_total", "ip_shortfall"),
}
STATUS_COLUMNS = ("commodity", "transfer_modality", "period", *STATUS_MEASURES, *FUNDED)
TEXT_COLUMNS = ("country", "latest_data", "commodity", "transfer_modality", "wbs_element")


def _range(col: Column, bounds: tuple[str, str]) -> Column:
    return col.between(F.lit(bounds[0]).cast("date"), F.lit(bounds[1]).cast("date"))


# ------------------------------------------------------------ pipeline lines

def typed_lines_frame(lines: DataFrame) -> DataFrame:
    """Pipeline lines with dates parsed; the literal text ``NA`` is missing, ``""`` stays text.

    Lines whose extract or period date cannot be read get null there; use
    ``readable_lines`` / ``unreadable_lines`` to split them.
    """
    return lines.withColumns({
        **{c: F.when(F.col(c) != F.lit("NA"), F.col(c)) for c in TEXT_COLUMNS},
        "data_extracted": day_first_date(F.col("data_extracted")),
        "period": day_first_date(F.col("period")),
    })


def typed_funding_lines(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT,
                        quarantine: str | None = None) -> DataFrame:
    """Lines with both dates readable; the others are written to ``quarantine`` as delivered."""
    raw = read_export(spark, root, "resourcing_lines", cfg)
    dates_ok = day_first_date(F.col("data_extracted")).isNotNull() & day_first_date(F.col("period")).isNotNull()
    target = quarantine or fresh_folder(spark, "funding_quarantine")
    raw.where(~dates_ok).write.mode("overwrite").parquet(target)
    typed = typed_lines_frame(raw.where(dates_ok))
    return typed.select("country", "data_extracted", "period", "latest_data", "commodity",
                        "transfer_modality", "wbs_element", "requirements_project_plan_resourcing",
                        "shortfalls_project_plan_resourcing")


def _status(rows: DataFrame, measures: dict[str, str], keys: list[str]) -> DataFrame:
    summed = rows.groupBy(*keys).agg(*[strict_sum(src).alias(out) for out, src in measures.items()])
    return summed.withColumns({out: F.col(t) - F.col(s) for out, (t, s) in FUNDED.items()})


def _selected_lines(spark: SparkSession, root: str, cfg: SituationConfig) -> DataFrame:
    """Country, period window and exclusions; a null commodity or budget line drops."""
    typed = typed_lines_frame(read_export(spark, root, "resourcing_lines", cfg))
    return typed.where((F.col("country") == F.lit(cfg.country))
                       & _range(F.col("period"), cfg.funding_period)
                       & (F.col("commodity") != F.lit(cfg.excluded_commodity))
                       & (F.col("wbs_element") != F.lit(cfg.excluded_budget_line)))


def funding_status_for(spark: SparkSession, root: str, extract: Column,
                       cfg: SituationConfig = DEFAULT) -> DataFrame:
    rows = _selected_lines(spark, root, cfg).where(F.col("data_extracted") == extract)
    return _status(rows, STATUS_MEASURES, ["commodity", "transfer_modality", "period"]).select(*STATUS_COLUMNS)


def funding_status(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Funding status of the pinned extract."""
    return funding_status_for(spark, root, F.lit(cfg.pinned_extract).cast("date"), cfg)


def funding_status_newest(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Funding status of the newest readable extract of the country (not the ``x`` flag)."""
    typed = typed_lines_frame(read_export(spark, root, "resourcing_lines", cfg))
    newest = typed.where(F.col("country") == F.lit(cfg.country)).agg(F.max("data_extracted")).scalar()
    return funding_status_for(spark, root, newest, cfg)


def funding_status_all_extracts(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Funding status of every readable extract, for trends across extracts."""
    rows = _selected_lines(spark, root, cfg).where(F.col("data_extracted").isNotNull())
    out = _status(rows, STATUS_MEASURES, ["data_extracted", "commodity", "transfer_modality", "period"])
    return out.select("data_extracted", *STATUS_COLUMNS)


def funding_gap_share(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Unfunded share of the implementation-plan requirement per commodity and modality."""
    status = funding_status(spark, root, cfg)
    out = status.groupBy("commodity", "transfer_modality").agg(
        strict_sum("ip_total").alias("ip_total"), strict_sum("ip_shortfall").alias("ip_shortfall"))
    return out.withColumn("gap_share", F.try_divide(F.col("ip_shortfall"), F.col("ip_total")))


def extract_dates(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Distinct extract dates of the pipeline, ascending, unreadable ones as one null last."""
    lines = read_export(spark, root, "resourcing_lines", cfg)
    return lines.select(day_first_date(F.col("data_extracted")).alias("data_extracted")).distinct() \
        .orderBy(F.asc_nulls_last("data_extracted"))


def latest_flagged_snapshot(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Lines of the extract flagged ``x`` as latest, for the country and a period window."""
    lines = read_export(spark, root, "resourcing_lines", cfg).withColumn("period", day_first_date(F.col("period")))
    kept = lines.where((F.col("country") == F.lit(cfg.country)) & (F.col("latest_data") == F.lit("x"))
                       & _range(F.col("period"), cfg.flagged_period))
    return kept.select("country", "data_extracted", "period", "commodity", "transfer_modality", "wbs_element",
                       "requirements_project_plan_resourcing", "shortfalls_project_plan_resourcing",
                       "requirements_implementation_plan_resourcing",
                       "shortfalls_implementation_plan_resourcing")


def extract_change(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Requirement and shortfall per budget line and period, each extract against the one before."""
    typed = typed_lines_frame(read_export(spark, root, "resourcing_lines", cfg))
    rows = typed.where((F.col("country") == F.lit(cfg.country)) & F.col("data_extracted").isNotNull()
                       & F.col("period").isNotNull())
    agg = rows.groupBy("data_extracted", "wbs_element", "period").agg(
        F.sum("requirements_implementation_plan_resourcing").alias("req"),
        F.sum("shortfalls_implementation_plan_resourcing").alias("short"))
    # One row per extract: a handful of dates, so this window is tiny.
    order = Window.orderBy("data_extracted")
    extracts = agg.select("data_extracted").distinct().select(
        "data_extracted", F.lag("data_extracted").over(order).alias("prev_extract"),
        F.lead("data_extracted").over(order).alias("next_extract"))
    later = agg.join(extracts.where(F.col("prev_extract").isNotNull()).select("data_extracted"),
                     "data_extracted")
    earlier = agg.join(extracts.where(F.col("next_extract").isNotNull()), "data_extracted") \
        .select(F.col("next_extract").alias("p_extract"), F.col("wbs_element").alias("p_wbs"),
                F.col("period").alias("p_period"), F.col("req").alias("prev_req"),
                F.col("short").alias("prev_short"))
    merged = outer_merge(later, earlier, [("data_extracted", "p_extract"), ("wbs_element", "p_wbs"),
                                          ("period", "p_period")])
    return merged.select("data_extracted", "wbs_element", "period", "prev_req", "req", "prev_short", "short",
                         (F.col("req") - F.col("prev_req")).alias("req_change"))


# ------------------------------------------------------- alternative export

def funding_status_alt_frame(extract: DataFrame, cfg: SituationConfig = DEFAULT,
                             origin: str | None = None) -> DataFrame:
    """Funding status from the alternative export, dated by spreadsheet serial.

    Rows are aggregated on the exact day first; only afterwards is the
    commodity renamed, the modality recoded and the period floored to its
    month, so output keys may repeat, as in the original report.
    """
    day = spreadsheet_day(F.col("period_date_format"), extract.schema["period_date_format"].dataType,
                          origin or cfg.serial_origin)
    rows = extract.withColumn("period", day).where(
        (F.col("recipient_key") == F.lit(cfg.country_code)) & _range(F.col("period"), cfg.alt_period)
        & (F.col("wbs_element") != F.lit(cfg.excluded_budget_line)))
    status = _status(rows, ALT_MEASURES, ["transfer_item", "transfer_modality", "period"])
    return status.withColumnsRenamed({"transfer_item": "commodity"}).withColumns({
        "transfer_modality": recode(F.col("transfer_modality"), dict(cfg.modality_aliases)),
        "period": month_start(F.col("period")),
    }).select(*STATUS_COLUMNS)


def funding_status_alt(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    return funding_status_alt_frame(read_export(spark, root, "resourcing_extract", cfg), cfg)


def funding_status_alt_compat(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """As ``funding_status_alt`` with the original day zero, two days late."""
    return funding_status_alt_frame(read_export(spark, root, "resourcing_extract", cfg), cfg,
                                    origin=COMPAT_SERIAL_ORIGIN)


def funding_exports_compared(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Requirement and shortfall of the implementation plan as both funding exports give them, and how they differ.

    One row per commodity, modality and month found in either the pinned
    pipeline extract or the alternative export, over the months that both
    cover. Unknown values are skipped, and a total without any known value is null.
    """
    months = max(cfg.funding_period[0], cfg.alt_period[0]), min(cfg.funding_period[1], cfg.alt_period[1])
    lines = _selected_lines(spark, root, cfg).where(F.col("data_extracted") == F.lit(cfg.pinned_extract).cast("date"))
    extract = read_export(spark, root, "resourcing_extract", cfg).withColumnRenamed("transfer_item", "commodity")
    day = spreadsheet_day(F.col("period_date_format"), extract.schema["period_date_format"].dataType, cfg.serial_origin)
    extract = extract.withColumn("period", day).where(
        (F.col("recipient_key") == cfg.country_code) & (F.col("commodity") != cfg.excluded_commodity)
        & (F.col("wbs_element") != cfg.excluded_budget_line))
    measures = [f"{side}_{name}" for side in ("first", "second") for name in ("total", "shortfall")]

    def part(rows: DataFrame, side: str, sources: dict[str, str]) -> DataFrame:
        own = {f"{side}_{name}": F.col(sources[f"ip_{name}"]) for name in ("total", "shortfall")}
        return rows.where(_range(F.col("period"), months)).select(
            "commodity", recode(F.col("transfer_modality"), dict(cfg.modality_aliases)).alias("transfer_modality"),
            month_start(F.col("period")).alias("month"),
            *[own.get(name, F.lit(None).cast("double")).alias(name) for name in measures])

    totals = part(lines, "first", STATUS_MEASURES).unionByName(part(extract, "second", ALT_MEASURES)) \
        .groupBy("commodity", "transfer_modality", "month").agg(*[F.sum(name).alias(name) for name in measures])
    return totals.select("*", (F.col("second_total") - F.col("first_total")).alias("total_diff"),
                         (F.col("second_shortfall") - F.col("first_shortfall")).alias("shortfall_diff"))


def funding_by_modality_month(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Implementation-plan requirement of the alternative status per modality and month."""
    return funding_status_alt(spark, root, cfg).groupBy("transfer_modality", "period") \
        .agg(strict_sum("ip_total_fcr").alias("total"))


# ------------------------------------------------------- donors and forecasts

def donor_totals(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Confirmed contributions per top-level donor for the country and year, largest first."""
    rows = read_export(spark, root, "contributions", cfg).where(
        (F.col("Recipient_Country_Code") == F.lit(cfg.country_code))
        & (F.col("Contribution_Year") == F.lit(cfg.contribution_year)))
    out = rows.groupBy(F.col("Top_Level_Donor_Name").alias("Donor_Name")) \
        .agg(strict_sum("Confirmed_Contribution_USD").alias("donor_usd"))
    return out.orderBy(F.desc_nulls_last("donor_usd"), F.asc("Donor_Name"))


def donor_share_rank(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Each donor's share of the year's confirmed total and its rank (ties share a rank)."""
    known = donor_totals(spark, root, cfg).where(F.col("donor_usd").isNotNull())
    total = known.agg(F.sum("donor_usd")).scalar()
    shares = known.select("Donor_Name", "donor_usd", F.try_divide(F.col("donor_usd"), total).alias("share"))
    return rank_by(shares, "donor_usd", "rank", descending=True)


def donor_year_over_year(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Contributions per donor and year with the change from the donor's previous year."""
    rows = read_export(spark, root, "contributions", cfg).where(
        F.col("Recipient_Country_Code") == F.lit(cfg.country_code))
    yearly = rows.groupBy(strip_space(F.col("Top_Level_Donor_Name")).alias("donor"),
                          F.col("Contribution_Year").alias("year")) \
        .agg(F.sum("Confirmed_Contribution_USD").alias("usd"))
    prior = yearly.select(F.col("donor").alias("p_donor"), (F.col("year") + 1).alias("p_year"),
                          F.col("usd").alias("prev_usd"))
    joined = yearly.join(prior, (F.col("donor").eqNullSafe(F.col("p_donor")))
                         & (F.col("year") == F.col("p_year")), "left")
    return joined.select("donor", "year", "usd", "prev_usd", (F.col("usd") - F.col("prev_usd")).alias("change"))


def _forecast_rows(spark: SparkSession, root: str, cfg: SituationConfig) -> DataFrame:
    return read_export(spark, root, "opportunities", cfg).where(
        (F.col("Country_Code") == F.lit(cfg.country_code))
        & (F.col("Contribution_Year") == F.lit(cfg.contribution_year))
        & (F.col("Forecast_Or_Contribution") == F.lit("Forecast"))
        & F.col("Probability").isin(*cfg.forecast_probabilities))


def forecast_total(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Total value of high and medium probability forecasts (0 when there are none)."""
    return _forecast_rows(spark, root, cfg).agg(strict_sum("Total_Value_USD").cast("double").alias("forecast"))


def forecast_by_donor(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """High and medium probability forecast value per donor and probability."""
    return _forecast_rows(spark, root, cfg).groupBy("Top_Level_Donor_Name", "Probability").agg(
        F.count(F.lit(1)).alias("n"), strict_sum("Total_Value_USD").alias("forecast"))


def resourcing_table(spark: SparkSession, root: str, cfg: SituationConfig = DEFAULT) -> DataFrame:
    """Funding status, donor totals and the forecast total stacked into one table."""
    return stack([funding_status(spark, root, cfg), donor_totals(spark, root, cfg),
                  forecast_total(spark, root, cfg)])




# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the jobs above return with the default
# settings; the tests compare each job with its statement.

_DAY_FIRST = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_WS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"
_WS_TRIM_SQL = f"regexp_replace(Top_Level_Donor_Name, '^{_WS}+|{_WS}+$', '', 'g')"


def _day_first_sql(expr: str) -> str:
    parts = [f"regexp_extract({expr}, '{_DAY_FIRST}', {i})" for i in (3, 2, 1)]
    return f"TRY_CAST({parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0') AS DATE)"


_SUMS = ",\n".join(
    f"  CASE WHEN count({src}) = count(*) THEN coalesce(sum({src}), 0) END AS {out}"
    for out, src in STATUS_MEASURES.items())
_ALT_SUMS = ",\n".join(
    f"  CASE WHEN count({src}) = count(*) THEN coalesce(sum({src}), 0) END AS {out}"
    for out, src in ALT_MEASURES.items())
_FUNDED = ", ".join(f"{t} - {s} AS {out}" for out, (t, s) in FUNDED.items())

TYPED_LINES_SQL = f"""
SELECT * REPLACE (
  nullif(country, 'NA') AS country, nullif(latest_data, 'NA') AS latest_data, nullif(commodity, 'NA') AS commodity,
  nullif(transfer_modality, 'NA') AS transfer_modality, nullif(wbs_element, 'NA') AS wbs_element,
  {_day_first_sql("data_extracted")} AS data_extracted, {_day_first_sql("period")} AS period)
FROM resourcing_lines
"""

TYPED_FUNDING_LINES_SQL = f"""
SELECT country, data_extracted, period, latest_data, commodity, transfer_modality, wbs_element,
       requirements_project_plan_resourcing, shortfalls_project_plan_resourcing
FROM ({TYPED_LINES_SQL}) WHERE data_extracted IS NOT NULL AND period IS NOT NULL
"""

_SELECTED_LINES_SQL = f"""
SELECT * FROM ({TYPED_LINES_SQL})
WHERE country = 'Nerovia' AND period BETWEEN DATE '2021-08-01' AND DATE '2022-01-31'
  AND commodity <> 'Fortified Paste' AND wbs_element <> 'XN01.08.041.CPA2'
"""


def _status_sql(extract_filter: str, keys: str) -> str:
    return f"""
WITH s AS (
SELECT {keys},
{_SUMS}
FROM ({_SELECTED_LINES_SQL}) WHERE {extract_filter} GROUP BY {keys}
)
SELECT {keys}, {", ".join(STATUS_MEASURES)}, {_FUNDED} FROM s
"""


FUNDING_STATUS_SQL = _status_sql("data_extracted = DATE '2021-07-19'", "commodity, transfer_modality, period")
FUNDING_STATUS_NEWEST_SQL = _status_sql(
    f"data_extracted = (SELECT max(data_extracted) FROM ({TYPED_LINES_SQL}) WHERE country = 'Nerovia')",
    "commodity, transfer_modality, period")
FUNDING_STATUS_ALL_EXTRACTS_SQL = _status_sql(
    "data_extracted IS NOT NULL", "data_extracted, commodity, transfer_modality, period")

FUNDING_GAP_SHARE_SQL = f"""
WITH g AS (
  SELECT commodity, transfer_modality,
         CASE WHEN count(ip_total) = count(*) THEN sum(ip_total) END AS ip_total,
         CASE WHEN count(ip_shortfall) = count(*) THEN sum(ip_shortfall) END AS ip_shortfall
  FROM ({FUNDING_STATUS_SQL}) GROUP BY ALL
)
SELECT *, CASE WHEN ip_total <> 0 THEN ip_shortfall / ip_total END AS gap_share FROM g
"""

EXTRACT_DATES_SQL = f"""
SELECT DISTINCT {_day_first_sql("data_extracted")} AS data_extracted FROM resourcing_lines
"""

LATEST_FLAGGED_SNAPSHOT_SQL = f"""
SELECT country, data_extracted, {_day_first_sql("period")} AS period, commodity, transfer_modality, wbs_element,
       requirements_project_plan_resourcing, shortfalls_project_plan_resourcing,
       requirements_implementation_plan_resourcing, shortfalls_implementation_plan_resourcing
FROM resourcing_lines
WHERE country = 'Nerovia' AND latest_data = 'x'
  AND {_day_first_sql("period")} BETWEEN DATE '2021-06-01' AND DATE '2021-11-30'
"""

EXTRACT_CHANGE_SQL = f"""
WITH a AS (
  SELECT data_extracted, wbs_element, period,
         sum(requirements_implementation_plan_resourcing) AS req,
         sum(shortfalls_implementation_plan_resourcing) AS short
  FROM ({TYPED_LINES_SQL})
  WHERE country = 'Nerovia' AND data_extracted IS NOT NULL AND period IS NOT NULL GROUP BY ALL
), e AS (
  SELECT data_extracted, lag(data_extracted) OVER (ORDER BY data_extracted) AS prev_extract
  FROM (SELECT DISTINCT data_extracted FROM a)
), later AS (
  SELECT a.* FROM a JOIN e USING (data_extracted) WHERE e.prev_extract IS NOT NULL
), earlier AS (
  SELECT e.data_extracted, a.wbs_element, a.period, a.req, a.short FROM a JOIN e ON a.data_extracted = e.prev_extract
)
SELECT coalesce(l.data_extracted, p.data_extracted) AS data_extracted,
       coalesce(l.wbs_element, p.wbs_element) AS wbs_element, coalesce(l.period, p.period) AS period,
       p.req AS prev_req, l.req, p.short AS prev_short, l.short, l.req - p.req AS req_change
FROM later l FULL OUTER JOIN earlier p
  ON l.data_extracted = p.data_extracted AND l.wbs_element IS NOT DISTINCT FROM p.wbs_element AND l.period = p.period
"""


def _alt_status_sql(origin: str) -> str:
    return f"""
WITH r AS (
  SELECT *, DATE '{origin}' + CAST(floor(period_date_format) AS INTEGER) AS period FROM resourcing_extract
), s AS (
  SELECT transfer_item, transfer_modality, period,
{_ALT_SUMS}
  FROM r
  WHERE recipient_key = 'XN' AND period BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'
    AND wbs_element <> 'XN01.08.041.CPA2'
  GROUP BY ALL
)
SELECT transfer_item AS commodity,
       CASE WHEN transfer_modality = 'CBT and Commodity Voucher' THEN 'C&V' ELSE transfer_modality END
         AS transfer_modality,
       CAST(date_trunc('month', period) AS DATE) AS period, {", ".join(STATUS_MEASURES)}, {_FUNDED}
FROM s
"""


FUNDING_STATUS_ALT_SQL = _alt_status_sql("1899-12-30")
FUNDING_STATUS_ALT_COMPAT_SQL = _alt_status_sql("1900-01-01")

FUNDING_BY_MODALITY_MONTH_SQL = f"""
SELECT transfer_modality, period,
       CASE WHEN count(ip_total_fcr) = count(*) THEN sum(ip_total_fcr) END AS total
FROM ({FUNDING_STATUS_ALT_SQL}) GROUP BY ALL
"""

DONOR_TOTALS_SQL = """
SELECT Top_Level_Donor_Name AS Donor_Name,
       CASE WHEN count(Confirmed_Contribution_USD) = count(*) THEN sum(Confirmed_Contribution_USD) END
         AS donor_usd
FROM contributions WHERE Recipient_Country_Code = 'XN' AND Contribution_Year = 2021
GROUP BY Top_Level_Donor_Name
"""

DONOR_SHARE_RANK_SQL = f"""
WITH d AS (SELECT * FROM ({DONOR_TOTALS_SQL}) WHERE donor_usd IS NOT NULL)
SELECT Donor_Name, donor_usd,
       CASE WHEN sum(donor_usd) OVER () <> 0 THEN donor_usd / sum(donor_usd) OVER () END AS share,
       CAST(rank() OVER (ORDER BY donor_usd DESC) AS INTEGER) AS rank
FROM d
"""

DONOR_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
  SELECT {_WS_TRIM_SQL} AS donor, Contribution_Year AS year, sum(Confirmed_Contribution_USD) AS usd
  FROM contributions WHERE Recipient_Country_Code = 'XN' GROUP BY ALL
)
SELECT y.donor, y.year, y.usd, p.usd AS prev_usd, y.usd - p.usd AS change
FROM y LEFT JOIN y p ON p.donor IS NOT DISTINCT FROM y.donor AND p.year = y.year - 1
"""

_FORECAST_ROWS_SQL = """
SELECT * FROM opportunities
WHERE Country_Code = 'XN' AND Contribution_Year = 2021 AND Forecast_Or_Contribution = 'Forecast'
  AND Probability IN ('High', 'Medium')
"""

FORECAST_TOTAL_SQL = f"""
SELECT CAST(CASE WHEN count(Total_Value_USD) = count(*) THEN coalesce(sum(Total_Value_USD), 0) END AS DOUBLE)
         AS forecast
FROM ({_FORECAST_ROWS_SQL})
"""

FORECAST_BY_DONOR_SQL = f"""
SELECT Top_Level_Donor_Name, Probability, count(*) AS n,
       CASE WHEN count(Total_Value_USD) = count(*) THEN sum(Total_Value_USD) END AS forecast
FROM ({_FORECAST_ROWS_SQL}) GROUP BY ALL
"""

RESOURCING_TABLE_SQL = f"""
SELECT * FROM ({FUNDING_STATUS_SQL})
UNION ALL BY NAME SELECT * FROM ({DONOR_TOTALS_SQL})
UNION ALL BY NAME SELECT * FROM ({FORECAST_TOTAL_SQL})
"""

FUNDING_EXPORTS_COMPARED_SQL = f"""
WITH lines AS (
  SELECT commodity, transfer_modality, period, requirements_implementation_plan_resourcing AS first_total,
         shortfalls_implementation_plan_resourcing AS first_shortfall
  FROM ({TYPED_LINES_SQL})
  WHERE country = 'Nerovia' AND data_extracted = DATE '2021-07-19'
    AND commodity <> 'Fortified Paste' AND wbs_element <> 'XN01.08.041.CPA2'
), extract AS (
  SELECT transfer_item AS commodity, transfer_modality,
         DATE '1899-12-30' + CAST(floor(period_date_format) AS INTEGER) AS period,
         requirements_impl_plan_resourcing AS second_total, shortfalls_impl_plan_resourcing AS second_shortfall
  FROM resourcing_extract
  WHERE recipient_key = 'XN' AND transfer_item <> 'Fortified Paste' AND wbs_element <> 'XN01.08.041.CPA2'
), both_exports AS (SELECT * FROM lines UNION ALL BY NAME SELECT * FROM extract),
totals AS (
  SELECT commodity, CASE transfer_modality WHEN 'CBT and Commodity Voucher' THEN 'C&V' ELSE transfer_modality END
           AS transfer_modality, CAST(date_trunc('month', period) AS DATE) AS month, sum(first_total) AS first_total,
         sum(first_shortfall) AS first_shortfall, sum(second_total) AS second_total, sum(second_shortfall) AS second_shortfall
  FROM both_exports WHERE period BETWEEN DATE '2021-08-01' AND DATE '2021-12-31' GROUP BY 1, 2, 3
)
SELECT *, second_total - first_total AS total_diff, second_shortfall - first_shortfall AS shortfall_diff FROM totals
"""
