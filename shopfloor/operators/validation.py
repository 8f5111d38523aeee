"""Validation of the four raw streams.

Each check function returns the raw rows with a ``rejection_reason`` column:
the first failing rule in the stream's rule order, NULL for a valid row. The
rules are one CASE chain of column expressions, so validation stays inside
whole-stage code generation. Machine and product membership come from a left
join against the id list of the dimension (a NULL id is simply unmatched),
never from ``NOT IN``, whose NULL semantics would accept unknown ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numeric import is_number
from shopfloor.functions.sqltext import number_ok
from shopfloor.functions.timeparts import SHIFT_IDS, parse_raw_timestamp


def _quoted(c: str) -> Column:
    """The value as sent between quotes; NULL is spelled None."""
    return F.concat(F.lit("'"), F.coalesce(F.col(c), F.lit("None")), F.lit("'"))


def with_known_flag(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag`` = whether ``df[key]`` equals some ``dim[key]`` exactly.

    Dimension keys are unique (the registry and reference lists promise it),
    so the left join never multiplies rows and needs no distinct pass.
    Whether the key list is broadcast is left to the planner's size estimate
    (reference lists are broadcast by their reader).
    """
    ids = dim.select(F.col(key).alias(f"_{flag}_id"), F.lit(True).alias(f"_{flag}_hit"))
    joined = df.join(ids, df[key] == ids[f"_{flag}_id"], "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))) \
        .drop(f"_{flag}_id", f"_{flag}_hit")


def production_checked(raw: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """Raw production with ``event_ts`` (parsed) and ``rejection_reason``."""
    df = with_known_flag(raw, machines, "machine_id", "_machine_known")
    df = with_known_flag(df, products, "product_id", "_product_known")
    df = df.withColumn("event_ts", parse_raw_timestamp("event_timestamp"))
    ideal, actual = F.col("ideal_cycle_time_sec"), F.col("actual_cycle_time_sec")
    reason = (
        F.when(F.col("event_ts").isNull(), F.lit("INVALID_TIMESTAMP_FORMAT"))
        .when(~(is_number(ideal) & (ideal > 0)), F.lit("INVALID_IDEAL_CYCLE_TIME: Must be > 0"))
        .when(~(is_number(actual) & (actual > 0)), F.lit("INVALID_ACTUAL_CYCLE_TIME: Must be > 0"))
        .when(~F.col("_machine_known"),
              F.concat(F.lit("UNKNOWN_MACHINE_ID: "), _quoted("machine_id"), F.lit(" not in dimension")))
        .when(~F.col("_product_known"),
              F.concat(F.lit("UNKNOWN_PRODUCT_ID: "), _quoted("product_id"), F.lit(" not in dimension")))
        .when(~F.coalesce(F.col("shift_id").isin(*SHIFT_IDS), F.lit(False)),
              F.concat(F.lit("UNKNOWN_SHIFT_ID: "), _quoted("shift_id"), F.lit(" not in dimension")))
    )
    return df.withColumn("rejection_reason", reason).drop("_machine_known", "_product_known")


def telemetry_checked(raw: DataFrame, machines: DataFrame) -> DataFrame:
    df = with_known_flag(raw, machines, "machine_id", "_machine_known")
    vib, temp = F.col("vibration_rms"), F.col("temperature_c")
    reason = (
        F.when(~(is_number(vib) & vib.between(0.0, 50.0)),
               F.lit("OUT_OF_BOUNDS_VIBRATION: Must be 0-50 mm/s"))
        .when(~(is_number(temp) & temp.between(-20.0, 250.0)),
              F.lit("OUT_OF_BOUNDS_TEMPERATURE: Must be -20 to 250 C"))
        .when(~F.col("_machine_known"), F.concat(F.lit("UNKNOWN_MACHINE_ID: "), _quoted("machine_id")))
    )
    return df.withColumn("rejection_reason", reason).drop("_machine_known")


def downtime_checked(raw: DataFrame, machines: DataFrame) -> DataFrame:
    df = with_known_flag(raw, machines, "machine_id", "_machine_known")
    dur = F.col("duration_minutes")
    reason = (
        F.when(~(is_number(dur) & (dur > 0)), F.lit("INVALID_DURATION: Must be > 0 min"))
        .when(~F.col("_machine_known"), F.concat(F.lit("UNKNOWN_MACHINE_ID: "), _quoted("machine_id")))
    )
    return df.withColumn("rejection_reason", reason).drop("_machine_known")


def quality_checked(raw: DataFrame) -> DataFrame:
    insp, defects = F.col("inspected_count"), F.col("defect_count")
    reason = (
        F.when(~F.coalesce(insp > 0, F.lit(False)), F.lit("INVALID_INSPECTED_COUNT: Must be > 0"))
        .when(~F.coalesce(defects <= insp, F.lit(False)),
              F.lit("LOGIC_ERROR: defect_count > inspected_count"))
    )
    return raw.withColumn("rejection_reason", reason)


def _rejections(checked: DataFrame, source_row: Column, record_id: str) -> DataFrame:
    return (checked.where(F.col("rejection_reason").isNotNull())
                   .select(source_row.cast("bigint").alias("source_row"),
                           F.col(record_id).alias("record_id"), "rejection_reason"))


def production_rejections(raw: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """Every failing raw production row (copies included) with its first failing rule."""
    return _rejections(production_checked(raw, machines, products), F.col("ingest_seq"), "production_id")


def telemetry_rejections(raw: DataFrame, machines: DataFrame) -> DataFrame:
    return _rejections(telemetry_checked(raw, machines), F.lit(None), "telemetry_id")


def downtime_rejections(raw: DataFrame, machines: DataFrame) -> DataFrame:
    return _rejections(downtime_checked(raw, machines), F.lit(None), "downtime_id")


def quality_rejections(raw: DataFrame) -> DataFrame:
    return _rejections(quality_checked(raw), F.lit(None), "quality_id")


# ---- the same rules restated in DuckDB SQL ------------------------------------------

TIMESTAMP_OK_SQL = ("(regexp_full_match(coalesce(event_timestamp, ''), "
          "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
          "AND try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def _q(col: str) -> str:
    return f"'''' || coalesce({col}, 'None') || ''''"


PRODUCTION_REASON_SQL = f"""CASE
    WHEN NOT {TIMESTAMP_OK_SQL} THEN 'INVALID_TIMESTAMP_FORMAT'
    WHEN NOT {number_ok('ideal_cycle_time_sec', 'ideal_cycle_time_sec > 0')}
        THEN 'INVALID_IDEAL_CYCLE_TIME: Must be > 0'
    WHEN NOT {number_ok('actual_cycle_time_sec', 'actual_cycle_time_sec > 0')}
        THEN 'INVALID_ACTUAL_CYCLE_TIME: Must be > 0'
    WHEN machine_id IS NULL OR machine_id NOT IN (SELECT machine_id FROM machines)
        THEN 'UNKNOWN_MACHINE_ID: ' || {_q('machine_id')} || ' not in dimension'
    WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
        THEN 'UNKNOWN_PRODUCT_ID: ' || {_q('product_id')} || ' not in dimension'
    WHEN shift_id IS NULL OR shift_id NOT IN ('SHIFT-M', 'SHIFT-A', 'SHIFT-N')
        THEN 'UNKNOWN_SHIFT_ID: ' || {_q('shift_id')} || ' not in dimension'
END"""

TELEMETRY_REASON_SQL = f"""CASE
    WHEN NOT {number_ok('vibration_rms', 'vibration_rms BETWEEN 0 AND 50')}
        THEN 'OUT_OF_BOUNDS_VIBRATION: Must be 0-50 mm/s'
    WHEN NOT {number_ok('temperature_c', 'temperature_c BETWEEN -20 AND 250')}
        THEN 'OUT_OF_BOUNDS_TEMPERATURE: Must be -20 to 250 C'
    WHEN machine_id IS NULL OR machine_id NOT IN (SELECT machine_id FROM machines)
        THEN 'UNKNOWN_MACHINE_ID: ' || {_q('machine_id')}
END"""

DOWNTIME_REASON_SQL = f"""CASE
    WHEN NOT {number_ok('duration_minutes', 'duration_minutes > 0')}
        THEN 'INVALID_DURATION: Must be > 0 min'
    WHEN machine_id IS NULL OR machine_id NOT IN (SELECT machine_id FROM machines)
        THEN 'UNKNOWN_MACHINE_ID: ' || {_q('machine_id')}
END"""

QUALITY_REASON_SQL = """CASE
    WHEN NOT coalesce(inspected_count > 0, false) THEN 'INVALID_INSPECTED_COUNT: Must be > 0'
    WHEN NOT coalesce(defect_count <= inspected_count, false) THEN 'LOGIC_ERROR: defect_count > inspected_count'
END"""


def _rejections_sql(table: str, reason: str, source_row: str, record_id: str) -> str:
    return (f"SELECT {source_row} AS source_row, {record_id} AS record_id, rejection_reason FROM "
            f"(SELECT *, {reason} AS rejection_reason FROM {table}) WHERE rejection_reason IS NOT NULL")


PRODUCTION_REJECTIONS_SQL = _rejections_sql("raw_production", PRODUCTION_REASON_SQL, "ingest_seq", "production_id")
TELEMETRY_REJECTIONS_SQL = _rejections_sql("raw_telemetry", TELEMETRY_REASON_SQL, "CAST(NULL AS BIGINT)",
                                           "telemetry_id")
DOWNTIME_REJECTIONS_SQL = _rejections_sql("raw_downtime", DOWNTIME_REASON_SQL, "CAST(NULL AS BIGINT)", "downtime_id")
QUALITY_REJECTIONS_SQL = _rejections_sql("raw_quality", QUALITY_REASON_SQL, "CAST(NULL AS BIGINT)", "quality_id")
