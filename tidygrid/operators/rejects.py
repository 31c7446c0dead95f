"""The reject log: every report a job skips, with the stage and reason.

A job never stops on one bad report; it returns its rejects as a DataFrame
beside its result. Stages are ordered, and a report is listed once per job,
under the earliest stage that fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.operators.sets import union_reports

# Stage of each reason, in the order checks are made.
STAGE_OF_REASON = {
    "bad_name_date": "name",
    "no_forecast": "sheet",
    "no_generation_sheet": "sheet",
    "no_area_anchor": "layout",
    "too_few_columns": "layout",
    "too_few_rows": "layout",
    "bad_report_date": "date",
}
STAGE_ORDER = ("decode", "name", "sheet", "layout", "date")


def stage_of(reason: Column) -> Column:
    expr = F.lit(None).cast("string")
    for r, s in STAGE_OF_REASON.items():
        expr = F.when(reason == r, F.lit(s)).otherwise(expr)
    return expr


def rejects_from_reasons(status: DataFrame, job: str, reason: Column) -> DataFrame:
    """(job, path, stage, reason) for every row of ``status`` whose first
    failing check, given as a ``when`` chain in ``reason``, is not null."""
    return (status.select("path", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .select(F.lit(job).alias("job"), "path", stage_of(F.col("reason")).alias("stage"), "reason"))


def collect_rejects(*rejects: DataFrame) -> DataFrame:
    """One reject list from several stages or jobs; per (job, path) the
    earliest stage is kept, combined map-side by ``min_by``."""
    allr = union_reports(*rejects)
    order = F.lit(len(STAGE_ORDER))
    for i, s in reversed(list(enumerate(STAGE_ORDER))):
        order = F.when(F.col("stage") == s, F.lit(i)).otherwise(order)
    return (allr.withColumn("_o", order)
            .groupBy("job", "path")
            .agg(F.min_by(F.struct("stage", "reason"), F.col("_o")).alias("r"))
            .select("job", "path", "r.stage", "r.reason"))
