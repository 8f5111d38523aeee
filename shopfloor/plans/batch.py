"""Batch jobs with side effects: dimension seeding, view refresh, upserts, rule runs, full load."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shopfloor.functions.numeric import count_true, dbl, round_half_up
from shopfloor.functions.sqltext import r as _r
from shopfloor.functions.timeparts import SHIFTS, date_key
from shopfloor.operators import curation as C
from shopfloor.operators import oee as O
from shopfloor.operators import rules as R
from shopfloor.operators import validation as V
from shopfloor.plans.ingest import STREAMS, fact_or_empty, ingest_stream, read_fact
from shopfloor.plans.warehouse import Warehouse
from shopfloor.sources import Landing

ALERT_KEY = ["rule_id", "machine_id", "triggered_at"]


# ---- dimensions --------------------------------------------------------------

def dimension_seeds(landing: Landing, as_of: dt.date = O.DEFAULT_AS_OF) -> dict[str, tuple[DataFrame, str]]:
    """Seed rows and key column of every warehouse dimension."""
    spark = landing.spark
    m = landing.machines
    lines = m.groupBy("line_id").agg(*[F.min(c).alias(c) for c in
                                       ("line_name", "line_type", "designed_capacity_uph", "factory_id")])
    factories = m.groupBy("factory_id").agg(*[F.min(c).alias(c) for c in
                                              ("factory_name", "country", "city", "time_zone")])
    shifts = spark.createDataFrame([(sid, name, minutes) for sid, name, _, minutes in SHIFTS],
                                   "shift_id string, shift_name string, planned_production_minutes int")
    dates = (O._date_spine(spark, O.DAILY_START, as_of)
             .select(date_key("full_date").alias("date_key"), "full_date",
                     F.extract(F.lit("DAYOFWEEK_ISO"), "full_date").alias("day_of_week"),
                     F.rpad(F.date_format("full_date", "EEEE"), 9, " ").alias("day_name"),
                     F.extract(F.lit("DAYOFWEEK_ISO"), "full_date").isin(6, 7).alias("is_weekend"),
                     F.weekofyear("full_date").alias("week_of_year"),
                     F.month("full_date").alias("month"),
                     F.rpad(F.date_format("full_date", "MMMM"), 9, " ").alias("month_name"),
                     F.quarter("full_date").alias("quarter"), F.year("full_date").alias("year")))
    return {
        "machine": (m.drop("line_name", "line_type", "designed_capacity_uph", "factory_name", "country",
                           "city", "time_zone"), "machine_id"),
        "line": (lines, "line_id"),
        "factory": (factories, "factory_id"),
        "product": (landing.products, "product_id"),
        "downtime_reason": (landing.downtime_reasons, "reason_id"),
        "defect_reason": (landing.defect_reasons, "defect_id"),
        "shift": (shifts, "shift_id"),
        "date": (dates, "date_key"),
    }


def seed_reference_dims(wh: Warehouse, landing: Landing) -> DataFrame:
    """Insert seed keys absent from each dimension; report (dimension, key_value, action)."""
    reports = []
    for dim, (rows, key) in dimension_seeds(landing).items():
        reports.append(wh.append_dim(dim, rows, key).select(F.lit(dim).alias("dimension"), "key_value", "action"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---- published tables ----------------------------------------------------------

def refresh_views(wh: Warehouse, production: DataFrame, downtime: DataFrame, machines: DataFrame,
                  reasons: DataFrame, as_of: dt.date = O.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and publish both pre-aggregated tables; returns (view_name, row_count)."""
    daily = O.daily_machine_oee(production, downtime, machines, reasons, as_of)
    hourly = O.hourly_line_performance(production)
    counts = [("daily_machine_oee", wh.publish("daily_machine_oee", daily)),
              ("hourly_line_performance", wh.publish("hourly_line_performance", hourly))]
    return wh.spark.createDataFrame(counts, "view_name string, row_count bigint")


def update_views(wh: Warehouse, machines: DataFrame, reasons: DataFrame, as_of: dt.date = O.DEFAULT_AS_OF) -> DataFrame:
    """Bring both pre-aggregated tables up to date with what was loaded since they were last; returns (view_name, row_count).

    Loads note the machine-days they touch. Those days, and days or machines
    that the daily table lacks so far, are computed anew from the months that
    hold them; all other rows are taken over. The first run builds the tables
    from all facts. A run that stops before its mark is written is repeated by
    the next one. Names and lines of machines stay as they were when a day was
    last computed; ``refresh_views`` takes changes of the registry into all days.
    Loads and this run must take turns.
    """
    noted, marks = wh.read_log("touched_days"), wh.read_log("views_taken_in")
    latest = noted.agg(F.max("noted_at")).first()[0] if noted is not None else None
    daily, hourly = wh.current("daily_machine_oee"), wh.current("hourly_line_performance")
    if latest is None or marks is None or daily is None or hourly is None:
        report = refresh_views(wh, fact_or_empty(wh, "production"), fact_or_empty(wh, "downtime"), machines, reasons, as_of)
    else:
        key = ["machine_id", "date_key"]
        mark = F.broadcast(marks.agg(F.max("taken_in").alias("mark")))
        # the calendar is bounded by the age of the plant
        calendar = machines.select("machine_id").crossJoin(F.broadcast(
            O._date_spine(wh.spark, O.DAILY_START, as_of).select(date_key("full_date").alias("date_key"))))
        wanted = (noted.join(mark, F.col("noted_at") > F.col("mark")).select(*key)
                       .union(calendar.join(daily, key, "left_anti")).distinct().checkpoint())
        days = [row[0] for row in wanted.select("date_key").distinct().collect()]
        months = sorted({f"{day // 10000}-{day // 100 % 100:02}" for day in days})
        production, downtime = (fact_or_empty(wh, stream, months) for stream in ("production", "downtime"))
        anew = O.daily_machine_oee(production.join(wanted, key, "left_semi"), downtime.join(wanted, key, "left_semi"),
                                   machines, reasons, as_of).join(wanted, key, "left_semi")
        hours = O.hourly_line_performance(production.where(F.col("date_key").isin(days)))
        tables = {"daily_machine_oee": daily.join(wanted, key, "left_anti").unionByName(anew).select(*daily.columns),
                  "hourly_line_performance": hourly.where(~date_key("production_hour").isin(days)).unionByName(hours)}
        counts = [(name, wh.publish(name, table) if days else wh.current(name).count()) for name, table in tables.items()]
        report = wh.spark.createDataFrame(counts, "view_name string, row_count bigint")
    if latest is not None:
        wh.append_log("views_taken_in", wh.spark.createDataFrame([(latest,)], "taken_in timestamp"))
    return report


def numbers_of(reports: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Reports with their key columns → (report, row_key, measure, value), a row for each number."""
    parts = []
    for name, (report, key) in reports.items():
        numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in key]
        row_key = F.concat_ws("|", *(F.col(k).cast("string") for k in key)) if key else F.lit("all")
        pairs = ", ".join(f"'{c}', double({c})" for c in numbers)
        parts.append(report.select(F.lit(name).alias("report"), row_key.alias("row_key"),
                                   F.expr(f"stack({len(numbers)}, {pairs}) AS (measure, value)")))
    return reduce(DataFrame.unionByName, parts)


UPSERT_COLUMNS = ["total_units_produced", "good_units", "total_downtime_minutes", "availability_rate",
                  "performance_rate", "quality_rate", "oee"]


def upsert_daily_oee(wh: Warehouse, landing: Landing, cutoff: dt.datetime,
                     as_of: dt.date = O.DEFAULT_AS_OF) -> DataFrame:
    """Fold rows landed at or after ``cutoff`` into a stored daily table, rewriting touched days only.

    The stored table is partitioned by date_key. Touched machine-days are the
    (machine, day) pairs of valid new production and downtime rows; they are
    recomputed from all facts (old and new together, so deduplication spans
    both), merged with the untouched machines of the same days, and written
    back with dynamic partition overwrite: other days are not rewritten.
    Returns the inserted or changed rows with their action.
    """
    spark = wh.spark
    m, p, r = landing.machines, landing.products, landing.downtime_reasons
    raw_p, raw_d = landing.raw_production, landing.raw_downtime
    before = F.col("landed_at") < F.lit(cutoff)
    path = wh.table_path("daily_machine_oee_stored")

    old_daily = O.daily_machine_oee(C.curated_production(raw_p.where(before), m, p),
                                    C.curated_downtime(raw_d.where(before), m), m, r, as_of)
    old_daily.write.mode("overwrite").partitionBy("date_key").parquet(path)

    new_p = V.production_checked(raw_p.where(~before), m, p).where(F.col("rejection_reason").isNull()) \
        .select("machine_id", date_key("event_ts").alias("date_key"))
    new_d = V.downtime_checked(raw_d.where(~before), m).where(F.col("rejection_reason").isNull()) \
        .select("machine_id", date_key("start_time").alias("date_key"))
    touched = new_p.unionByName(new_d).distinct().checkpoint()

    all_p = C.curated_production(raw_p, m, p).join(touched, ["machine_id", "date_key"], "left_semi")
    all_d = C.curated_downtime(raw_d, m).join(touched, ["machine_id", "date_key"], "left_semi")
    recomputed = (O.daily_machine_oee(all_p, all_d, m, r, as_of)
                  .join(touched, ["machine_id", "date_key"], "left_semi"))

    stored = spark.read.parquet(path)
    days = touched.select("date_key").distinct()
    kept_rows = (stored.join(days, "date_key", "left_semi")
                       .join(touched, ["machine_id", "date_key"], "left_anti"))
    merged = kept_rows.unionByName(recomputed.select(*stored.columns)).checkpoint()

    previous = stored.join(touched, ["machine_id", "date_key"], "left_semi") \
        .select("machine_id", "date_key", *[F.col(c).alias(f"_old_{c}") for c in UPSERT_COLUMNS]) \
        .withColumn("_was_stored", F.lit(True))
    compared = recomputed.join(previous, ["machine_id", "date_key"], "left")
    same = F.lit(True)
    for c in UPSERT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changes = (compared.where(F.col("_was_stored").isNull() | ~same)
               .select("machine_id", "full_date",
                       F.when(F.col("_was_stored"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
                       "total_units_produced", "good_units",
                       F.col("total_downtime_minutes").cast("decimal(12,2)").alias("total_downtime_minutes"),
                       "availability_rate", "performance_rate", "quality_rate", "oee")
               .checkpoint())
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(path)
    return changes


# ---- rules and incidents ---------------------------------------------------------

def fixed_rule_alerts(telemetry: DataFrame, downtime: DataFrame, rules: DataFrame) -> DataFrame:
    return R.alerts_vibration(telemetry, rules).unionByName(R.alerts_downtime(downtime, rules))


OPENED_COLUMNS = ["alert_id", "rule_id", "machine_id", "triggered_at", "rule_name", "metric_name",
                  "observed_value", "threshold_value", "severity", "status", "root_cause"]


def open_incidents_from_alerts(wh: Warehouse, alerts: DataFrame) -> DataFrame:
    """Store new alerts and open one incident per new alert; returns the opened incidents.

    Alerts and incidents are each compared with their own table, so a re-run
    opens nothing, and one after a stop between the two writes opens the rest.
    """
    incidents = R.incidents_from_alerts(alerts)
    stored = wh.read_fact("incidents", ["incident_id"])
    new = incidents if stored is None else incidents.join(stored, "incident_id", "left_anti")
    new = new.checkpoint()
    wh.append_new("alerts", alerts.withColumn("alert_id", R.alert_id(F.col("rule_id"), F.col("machine_id"), F.col("triggered_at"))),
                  ALERT_KEY, "triggered_at")
    wh.append_new("incidents", new.withColumn("created_at", F.col("triggered_at")), ["incident_id"], "created_at")
    return new.select(*OPENED_COLUMNS)


def store_alerts(wh: Warehouse, alerts: DataFrame) -> DataFrame:
    """Append the alerts that the rule-alert fact lacks; returns the whole fact."""
    wh.append_new("rule_alerts", alerts, ["rule_id", "machine_id", "triggered_at", "observed_value", "shift_id"], "triggered_at")
    stored = wh.read_fact("rule_alerts", alerts.columns)
    return alerts if stored is None else stored


def evaluated_alerts(production: DataFrame, telemetry: DataFrame, downtime: DataFrame, machines: DataFrame,
                     reasons: DataFrame, rules: DataFrame, metrics=R.ALL_METRICS,
                     as_of: dt.date = O.DEFAULT_AS_OF) -> DataFrame:
    """All active rules against every metric they name (the full rule evaluation).

    Several metric rows of a machine can lie at one instant; alerts that are
    equal in every column are one.
    """
    needs = set(metrics)
    shift = O.shift_oee(production, downtime, machines, reasons) if needs & {"OEE", "TARGET_ACHIEVEMENT"} else None
    fails = None
    if "DOWNTIME_MINUTES" in needs:
        fails = O.known_reason_downtime(downtime, reasons).where(~F.col("is_planned"))
    batches = R.batch_rejection_rates(production) if "REJECTION_RATE" in needs else None
    daily = O.daily_machine_oee(production, downtime, machines, reasons, as_of) if "QUALITY_RATE" in needs else None
    rows = R.metric_rows(list(metrics), shift=shift, failures=fails, batches=batches,
                         telemetry=telemetry if needs & set(R.SENSOR_METRICS) else None, daily=daily)
    return R.evaluate_rules(rows, rules, machines).distinct()


# ---- the whole load ------------------------------------------------------------------

def data_quality_report(wh: Warehouse, incidents: DataFrame) -> DataFrame:
    """One-row health report over the warehouse after a load (lazy one-row aggregates)."""
    spark = wh.spark

    def count_of(df, alias):
        if df is None:
            return spark.createDataFrame([(0,)], f"{alias} bigint")
        return df.agg(F.count(F.lit(1)).cast("bigint").alias(alias))

    tel = read_fact(wh, "telemetry")
    parts = [count_of(read_fact(wh, "production"), "fact_production_rows"),
             count_of(tel, "fact_sensor_telemetry_rows"),
             count_of(read_fact(wh, "downtime"), "fact_downtime_rows"),
             count_of(read_fact(wh, "quality"), "fact_quality_rows"),
             count_of(wh.read_log("quarantine"), "quarantine_rows")]
    audit = wh.read_log("etl_audit")
    parts.append(audit.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
                             ("rows_extracted", "rows_loaded", "rows_rejected", "rows_deduplicated")]))
    parts.append(tel.agg(count_true("is_anomaly").cast("bigint").alias("sensor_anomalies")) if tel is not None
                 else spark.createDataFrame([(0,)], "sensor_anomalies bigint"))
    parts.append(incidents.agg(F.count_if(F.col("status") == "OPEN").cast("bigint").alias("open_incidents"),
                               F.count_if(F.col("status") == "RESOLVED").cast("bigint").alias("resolved_incidents")))
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    stored = (F.col("fact_production_rows") + F.col("fact_sensor_telemetry_rows") + F.col("fact_downtime_rows")
              + F.col("fact_quality_rows") + F.col("quarantine_rows"))
    validity = F.when(F.col("rows_extracted") == 0, F.lit(100.0)).otherwise(
        round_half_up(dbl("rows_loaded") / dbl("rows_extracted") * 100.0, 2))
    return row.select(
        "fact_production_rows", "fact_sensor_telemetry_rows", "fact_downtime_rows", "fact_quality_rows",
        "quarantine_rows", stored.alias("total_records_stored"),
        "rows_extracted", "rows_loaded", "rows_rejected", "rows_deduplicated",
        validity.alias("data_validity_pct"),
        F.when(stored == 0, F.lit(0.0)).otherwise(
            round_half_up(dbl("quarantine_rows") / dbl(stored) * 100.0, 3)).alias("quarantine_rate_pct"),
        "sensor_anomalies",
        F.when(F.col("fact_sensor_telemetry_rows") == 0, F.lit(0.0)).otherwise(
            round_half_up(dbl("sensor_anomalies") / dbl("fact_sensor_telemetry_rows") * 100.0, 2))
        .alias("anomaly_rate_pct"),
        "open_incidents", "resolved_incidents",
        F.when(validity >= 98, F.lit("EXCELLENT")).otherwise(F.lit("WARNING")).alias("overall_data_health"))


def ingest_batch(spark: SparkSession, wh: Warehouse, landing: Landing, batch_id: str,
                 as_of: dt.date = O.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The whole load; returns (counts row, data quality report)."""
    seed_reference_dims(wh, landing)
    for stream in STREAMS:
        ingest_stream(wh, landing, stream, batch_id)
    prod, tel = read_fact(wh, "production"), read_fact(wh, "telemetry")
    down = read_fact(wh, "downtime")
    m, r, rules = landing.machines, landing.downtime_reasons, landing.alert_rules
    update_views(wh, m, r, as_of)
    opened = open_incidents_from_alerts(wh, fixed_rule_alerts(tel, down, rules))
    n_opened = opened.count()
    store_alerts(wh, evaluated_alerts(prod, tel, down, m, r, rules, as_of=as_of))
    report = data_quality_report(wh, landing.incidents)
    counts = report.select(
        F.lit(batch_id).alias("batch_identifier"), "fact_production_rows", "fact_sensor_telemetry_rows",
        "fact_downtime_rows", "fact_quality_rows",
        F.col("quarantine_rows").cast("bigint").alias("quarantine_rows"))
    quarantine_now = wh.read_log("quarantine").where(F.col("batch_identifier") == batch_id) \
        .agg(F.count(F.lit(1)).alias("_q"))
    counts = (counts.crossJoin(quarantine_now)
              .select("batch_identifier", "fact_production_rows", "fact_sensor_telemetry_rows",
                      "fact_downtime_rows", "fact_quality_rows",
                      F.col("_q").cast("bigint").alias("quarantine_rows"),
                      F.lit(n_opened).cast("bigint").alias("incidents_opened")))
    return counts, report


# ---- results of a first load into an empty warehouse, restated in DuckDB SQL -----------------

_LOAD_WITH = (f"WITH {C.CUR_PRODUCTION_CTE},\n{C.CUR_TELEMETRY_CTE},\n{C.CUR_DOWNTIME_CTE},\n{C.CUR_QUALITY_CTE},\n"
              f"""counts AS (
    SELECT (SELECT count(*) FROM cur_production) AS fact_production_rows,
           (SELECT count(*) FROM cur_telemetry) AS fact_sensor_telemetry_rows,
           (SELECT count(*) FROM cur_downtime) AS fact_downtime_rows,
           (SELECT count(*) FROM cur_quality) AS fact_quality_rows,
           (SELECT count(*) FROM ({V.PRODUCTION_REJECTIONS_SQL})) + (SELECT count(*) FROM ({V.TELEMETRY_REJECTIONS_SQL}))
           + (SELECT count(*) FROM ({V.DOWNTIME_REJECTIONS_SQL})) + (SELECT count(*) FROM ({V.QUALITY_REJECTIONS_SQL}))
               AS quarantine_rows,
           (SELECT count(*) FROM raw_production) + (SELECT count(*) FROM raw_telemetry)
           + (SELECT count(*) FROM raw_downtime) + (SELECT count(*) FROM raw_quality) AS rows_extracted,
           (SELECT count(*) FILTER (WHERE is_anomaly) FROM cur_telemetry) AS sensor_anomalies)\n""")

DATA_QUALITY_REPORT_SQL = _LOAD_WITH + f"""SELECT fact_production_rows, fact_sensor_telemetry_rows, fact_downtime_rows, fact_quality_rows,
       quarantine_rows, total_records_stored, rows_extracted, rows_loaded, quarantine_rows AS rows_rejected,
       rows_extracted - quarantine_rows - rows_loaded AS rows_deduplicated,
       CASE WHEN rows_extracted = 0 THEN 100.0 ELSE {_r('CAST(rows_loaded AS DOUBLE) / rows_extracted * 100', 2)} END
           AS data_validity_pct,
       CASE WHEN total_records_stored = 0 THEN 0.0
            ELSE {_r('CAST(quarantine_rows AS DOUBLE) / total_records_stored * 100', 3)} END AS quarantine_rate_pct,
       sensor_anomalies,
       CASE WHEN fact_sensor_telemetry_rows = 0 THEN 0.0
            ELSE {_r('CAST(sensor_anomalies AS DOUBLE) / fact_sensor_telemetry_rows * 100', 2)} END AS anomaly_rate_pct,
       (SELECT count(*) FROM incidents WHERE status = 'OPEN') AS open_incidents,
       (SELECT count(*) FROM incidents WHERE status = 'RESOLVED') AS resolved_incidents,
       CASE WHEN rows_extracted = 0 OR {_r('CAST(rows_loaded AS DOUBLE) / rows_extracted * 100', 2)} >= 98
            THEN 'EXCELLENT' ELSE 'WARNING' END AS overall_data_health
FROM (SELECT *, fact_production_rows + fact_sensor_telemetry_rows + fact_downtime_rows + fact_quality_rows
                + quarantine_rows AS total_records_stored,
             fact_production_rows + fact_sensor_telemetry_rows + fact_downtime_rows + fact_quality_rows AS rows_loaded
      FROM counts)"""

INGEST_BATCH_SQL = _LOAD_WITH + f""", opened AS (SELECT count(*) AS n FROM ({R.OPEN_INCIDENTS_FROM_ALERTS_SQL}))
SELECT 'batch-full-load' AS batch_identifier, fact_production_rows, fact_sensor_telemetry_rows,
       fact_downtime_rows, fact_quality_rows, quarantine_rows, (SELECT n FROM opened) AS incidents_opened
FROM counts"""

SEED_REFERENCE_DIMS_SQL = """SELECT 'machine' AS dimension, machine_id AS key_value, 'inserted' AS action FROM machines
UNION ALL SELECT DISTINCT 'line', line_id, 'inserted' FROM machines
UNION ALL SELECT DISTINCT 'factory', factory_id, 'inserted' FROM machines
UNION ALL SELECT 'product', product_id, 'inserted' FROM products
UNION ALL SELECT 'downtime_reason', reason_id, 'inserted' FROM downtime_reasons
UNION ALL SELECT 'defect_reason', defect_id, 'inserted' FROM defect_reasons
UNION ALL SELECT 'shift', s, 'inserted' FROM (VALUES ('SHIFT-M'), ('SHIFT-A'), ('SHIFT-N')) t(s)
UNION ALL SELECT 'date', strftime(CAST(d AS DATE), '%Y%m%d'), 'inserted'
          FROM generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-09-16', INTERVAL 1 DAY) g(d)"""

REFRESH_VIEWS_SQL = (O.DAILY_WITH + ", hourly AS (" + O.HOURLY_SELECT_SQL + ")\n"
                     "SELECT 'daily_machine_oee' AS view_name, (SELECT count(*) FROM daily) AS row_count\n"
                     "UNION ALL SELECT 'hourly_line_performance', (SELECT count(*) FROM hourly)")
