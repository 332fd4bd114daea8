"""Validation, typing and audits.

A posting is stored in all of its tables or in none: the gate computes one
reason per posting before any table is derived from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from postingflow import schemas
from postingflow.functions import columns as C

REQUIRED = ("job_id", "title", "description", "requirements")
STORABLE_REQUIRED = (
    "title",
    "posting_date",
    "closing_date",
    "job_id",
    "industry",
    "working_hours",
    "shift_pattern",
    "job_level",
    "years_of_exp",
    "vacancies",
)


def _first_of(pairs):
    """Struct(reason, field) of the first condition that holds, else null."""
    expr = None
    for cond, reason, field in pairs:
        val = F.struct(F.lit(reason).alias("reason"), F.lit(field).alias("field"))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def required_fields(fields: DataFrame) -> DataFrame:
    """Name the first of id, title, description, requirements that is null."""
    missing = None
    for f in REQUIRED:
        missing = F.when(F.col(f).isNull(), F.lit(f)) if missing is None else missing.when(F.col(f).isNull(), F.lit(f))
    return fields.withColumn("missing", missing).withColumn("passed", F.col("missing").isNull())


def gate_reason(formats=C.DATE_FORMATS):
    """(reason, field) of the first check a posting fails, else null."""
    checks = [(F.col(f).isNull(), "missing_field", f) for f in STORABLE_REQUIRED]
    checks.append((~C.is_int_text("vacancies") | C.to_int("vacancies").isNull(), "bad_integer", "vacancies"))
    for f in ("posting_date", "closing_date"):
        checks.append((C.parse_date(f, formats).isNull(), "bad_date", f))
    return _first_of(checks)


def storable_gate(fields: DataFrame) -> DataFrame:
    """Add reason, field and storable to detail fields."""
    g = gate_reason()
    return (
        fields.withColumn("_g", g)
        .withColumn("reason", F.col("_g.reason"))
        .withColumn("field", F.col("_g.field"))
        .withColumn("storable", F.col("_g").isNull())
        .drop("_g")
    )


def job_projection(postings: DataFrame, as_of) -> DataFrame:
    """Type storable postings into stored job rows (plus their card key)."""
    return postings.select(
        *[c for c in ("page_no", "run_id", "fetched_at", "position") if c in postings.columns],
        C.strip_text("job_id").alias("job_id"),
        "title",
        "description",
        "requirements",
        C.parse_date("posting_date").alias("posting_date"),
        C.parse_date("closing_date").alias("closing_date"),
        C.update_time(as_of).alias("last_updated"),
        "url",
        "salary",
        "shift_pattern",
        "working_hours",
        C.to_int("vacancies").alias("vacancies"),
        "years_of_exp",
    )


# --- audits -----------------------------------------------------------------

_BYTES_64K = ("title", "description", "requirements", "url")
_BYTES_255 = ("salary", "shift_pattern", "working_hours", "years_of_exp")


def _violations(df: DataFrame, table: str, row_key, rules) -> DataFrame:
    arr = F.array(*[F.when(cond, F.lit(name)) for cond, name in rules])
    return (
        df.select(row_key.alias("row_key"), F.explode(F.array_compact(arr)).alias("rule"))
        .groupBy("row_key", "rule")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table_name"), "row_key", "rule", "n")
    )


def column_limits_check(stored_job: DataFrame, dimension_label: DataFrame) -> DataFrame:
    """One row per (table, row key, violated rule) with the rows behind it."""
    job_rules = [(F.col(c).isNull(), f"{c}:not_null") for c in schemas.JOB_COLUMNS]
    job_rules.append((F.char_length("job_id") > 20, "job_id:chars"))
    job_rules += [(F.octet_length(c) > 65535, f"{c}:bytes") for c in _BYTES_64K]
    job_rules += [(F.octet_length(c) > 255, f"{c}:bytes") for c in _BYTES_255]
    job_rules.append((~F.col("vacancies").between(-128, 127), "vacancies:range"))
    jobs = _violations(stored_job, "stored_job", F.col("job_id"), job_rules)

    is_cat = F.col("dimension") == "job_category"
    dim_rules = [
        (F.col("label").isNull(), "label:not_null"),
        (is_cat & (F.char_length("label") > 255), "label:chars"),
        (~is_cat & (F.octet_length("label") > 255), "label:bytes"),
        (~F.col("label_id").between(1, 32767), "label_id:range"),
    ]
    key = F.concat_ws("|", F.col("dimension"), F.col("label_id").cast("string"))
    dims = _violations(dimension_label, "dimension_label", key, dim_rules)
    return jobs.unionByName(dims)


def foreign_key_check(job_link: DataFrame, stored_job: DataFrame, dimension_label: DataFrame) -> DataFrame:
    """Link rows pointing to a job or a label that does not exist (exact match)."""
    links = job_link.groupBy("job_id", "dimension", "label_id").agg(F.count(F.lit(1)).alias("n"))
    jobs = stored_job.select("job_id").distinct()
    labels = dimension_label.select("dimension", "label_id").distinct()
    no_job = links.join(jobs, "job_id", "left_anti").withColumn("missing", F.lit("job"))
    no_label = links.join(labels, ["dimension", "label_id"], "left_anti").withColumn("missing", F.lit("label"))
    return no_job.unionByName(no_label).select("job_id", "dimension", "label_id", "missing", "n")


def primary_key_check(stored_job: DataFrame, dimension_label: DataFrame, job_link: DataFrame) -> DataFrame:
    """Key values held by more than one row, per table."""

    def dup(df, table, cols):
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        return (
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .select(F.lit(table).alias("table_name"), key.alias("row_key"), "n")
        )

    return reduce(
        DataFrame.unionByName,
        [
            dup(stored_job, "stored_job", ["job_id"]),
            dup(dimension_label, "dimension_label", ["dimension", "label_id"]),
            dup(job_link, "job_link", ["job_id", "dimension", "label_id"]),
        ],
    )


def stored_tables_audit(stored_job: DataFrame, dimension_label: DataFrame, job_link: DataFrame) -> DataFrame:
    """Column limits, dangling links and repeated keys as one list of violations."""
    limits = column_limits_check(stored_job, dimension_label).select(
        F.lit("limits").alias("check"), "table_name", "row_key", "rule", "n"
    )
    fk = foreign_key_check(job_link, stored_job, dimension_label).select(
        F.lit("foreign_key").alias("check"),
        F.lit("job_link").alias("table_name"),
        F.concat_ws("|", "job_id", "dimension", F.col("label_id").cast("string")).alias("row_key"),
        F.col("missing").alias("rule"),
        "n",
    )
    pk = primary_key_check(stored_job, dimension_label, job_link).select(
        F.lit("primary_key").alias("check"), "table_name", "row_key", F.lit("duplicate_key").alias("rule"), "n"
    )
    return limits.unionByName(fk).unionByName(pk)
