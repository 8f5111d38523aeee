"""Inspection quality: defect Pareto and scrap / rework / first-pass yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numeric import dbl, rate4, round_half_up
from shopfloor.functions.sqltext import r as _r
from shopfloor.operators.curation import CUR_QUALITY_CTE


def defect_pareto(quality: DataFrame, defect_reasons: DataFrame) -> DataFrame:
    """Defects per listed defect reason, ranked, with share and cumulative share.

    Aggregation first reduces the facts to one row per defect reason (a
    fixed-size list), so the global ranking windows run on a handful of rows.
    """
    agg = (quality.groupBy("defect_id")
           .agg(F.count(F.lit(1)).alias("inspections"),
                F.sum("defect_count").cast("bigint").alias("defects"),
                F.sum("scrap_count").cast("bigint").alias("scrap_units"),
                F.sum("scrap_cost_usd").cast("decimal(18,2)").alias("scrap_cost_usd")))
    listed = F.broadcast(defect_reasons.select("defect_id", "defect_name", "defect_category", "is_critical"))
    order = Window.orderBy(F.col("defects").desc(), F.col("defect_id").asc())
    total = F.sum("defects").over(Window.partitionBy())
    running = F.sum("defects").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (agg.join(listed, "defect_id")
            .select("defect_id", "defect_name", "defect_category", "is_critical", "inspections",
                    "defects", "scrap_units", "scrap_cost_usd",
                    round_half_up(F.try_divide(dbl("defects"), dbl(total)) * 100.0, 2).alias("pct_of_defects"),
                    round_half_up(F.try_divide(dbl(running), dbl(total)) * 100.0, 2).alias("cumulative_pct"),
                    F.row_number().over(order).alias("pareto_rank"))
            .orderBy("pareto_rank"))


def scrap_rework_fpy(quality: DataFrame) -> DataFrame:
    agg = (quality.groupBy("product_id")
           .agg(F.sum("inspected_count").cast("bigint").alias("inspected"),
                F.sum("defect_count").cast("bigint").alias("defects"),
                F.sum("scrap_count").cast("bigint").alias("scrap"),
                F.sum("rework_count").cast("bigint").alias("rework"),
                F.sum("scrap_cost_usd").cast("decimal(18,2)").alias("scrap_cost_usd")))
    fpy = F.lit(1.0) - F.try_divide(dbl("defects"), F.nullif(dbl("inspected"), F.lit(0.0)))
    return agg.select("product_id", "inspected", "defects", "scrap", "rework", "scrap_cost_usd",
                      rate4("rework", "defects").alias("rework_ratio"),
                      round_half_up(fpy, 4).alias("first_pass_yield"))



# ---- the same reports restated in DuckDB SQL ---------------------------------------------

DEFECT_PARETO_SQL = f"""WITH {CUR_QUALITY_CTE},
agg AS (
    SELECT defect_id, count(*) AS inspections, CAST(sum(defect_count) AS BIGINT) AS defects,
           CAST(sum(scrap_count) AS BIGINT) AS scrap_units, CAST(sum(scrap_cost_usd) AS DECIMAL(18,2)) AS scrap_cost_usd
    FROM cur_quality GROUP BY defect_id),
listed AS (SELECT a.*, r.defect_name, r.defect_category, r.is_critical
           FROM agg a JOIN defect_reasons r ON r.defect_id = a.defect_id),
ranked AS (SELECT *, sum(defects) OVER () AS total,
                  sum(defects) OVER (ORDER BY defects DESC, defect_id ROWS UNBOUNDED PRECEDING) AS running,
                  row_number() OVER (ORDER BY defects DESC, defect_id) AS rk FROM listed)
SELECT defect_id, defect_name, defect_category, is_critical, inspections, defects, scrap_units, scrap_cost_usd,
       {_r('CAST(defects AS DOUBLE) / total * 100', 2)} AS pct_of_defects,
       {_r('CAST(running AS DOUBLE) / total * 100', 2)} AS cumulative_pct,
       CAST(rk AS INTEGER) AS pareto_rank
FROM ranked ORDER BY rk"""

SCRAP_REWORK_FPY_SQL = f"""WITH {CUR_QUALITY_CTE}
SELECT product_id, CAST(sum(inspected_count) AS BIGINT) AS inspected, CAST(sum(defect_count) AS BIGINT) AS defects,
       CAST(sum(scrap_count) AS BIGINT) AS scrap, CAST(sum(rework_count) AS BIGINT) AS rework,
       CAST(sum(scrap_cost_usd) AS DECIMAL(18,2)) AS scrap_cost_usd,
       {_r('CAST(sum(rework_count) AS DOUBLE) / NULLIF(sum(defect_count), 0)', 4)} AS rework_ratio,
       {_r('1 - CAST(sum(defect_count) AS DOUBLE) / NULLIF(sum(inspected_count), 0)', 4)} AS first_pass_yield
FROM cur_quality GROUP BY product_id"""
