"""Declared schemas of the captured pages and the stored tables.

Inputs are always read under these schemas; nothing is inferred from files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LISTING_PAGES = _schema(
    ("page_no", IntegerType()),
    ("run_id", LongType()),
    ("url", StringType()),
    ("html", StringType()),
    ("fetched_at", TimestampType()),
)

DETAIL_PAGES = _schema(
    ("url", StringType()),
    ("run_id", LongType()),
    ("html", StringType()),
    ("fetched_at", TimestampType()),
)

JOB = _schema(
    ("job_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("requirements", StringType()),
    ("posting_date", DateType()),
    ("closing_date", DateType()),
    ("last_updated", TimestampType()),
    ("url", StringType()),
    ("salary", StringType()),
    ("shift_pattern", StringType()),
    ("working_hours", StringType()),
    ("vacancies", IntegerType()),
    ("years_of_exp", StringType()),
)
JOB_COLUMNS = [f.name for f in JOB.fields]

DIMENSION_LABEL = _schema(
    ("dimension", StringType()),
    ("label_id", LongType()),
    ("label", StringType()),
)

JOB_LINK = _schema(
    ("job_id", StringType()),
    ("dimension", StringType()),
    ("label_id", LongType()),
)

CRAWL_RUNS = _schema(
    ("run_id", LongType()),
    ("start_page", IntegerType()),
    ("stop_page", IntegerType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
)

LABEL_REKEYS = _schema(
    ("dimension", StringType()),
    ("old_id", LongType()),
    ("new_id", LongType()),
    ("requested_at", TimestampType()),
)

DETAIL_ATTEMPTS = _schema(
    ("url", StringType()),
    ("run_id", LongType()),
    ("attempted_at", TimestampType()),
    ("error", StringType()),
)

# Postings of another store, with their label texts in lists.
ARCHIVED_POSTING = StructType(
    JOB.fields
    + [
        StructField(n, ArrayType(StringType()), True)
        for n in ("job_categories", "employment_types", "industries", "locations", "job_levels")
    ]
)

PAGES = _schema(
    ("page_id", LongType()),
    ("url", StringType()),
    ("html", StringType()),
)

REJECTS = _schema(
    ("url", StringType()),
    ("job_id", StringType()),
    ("stage", StringType()),
    ("reason", StringType()),
    ("field", StringType()),
)

# Tables as the ingest job reads them, by name.
TABLES = {
    "listing_pages": LISTING_PAGES,
    "detail_pages": DETAIL_PAGES,
    "stored_job": JOB,
    "dimension_label": DIMENSION_LABEL,
    "job_link": JOB_LINK,
    "crawl_runs": CRAWL_RUNS,
    "label_rekeys": LABEL_REKEYS,
    "label_merges": LABEL_REKEYS,
    "detail_attempts": DETAIL_ATTEMPTS,
    "archived_posting": ARCHIVED_POSTING,
    "pages": PAGES,
}

# The five label dimensions: dimension name, id column of its own table,
# and the posting field that carries its labels.
DIMENSIONS = (
    ("job_category", "category_id", "categories"),
    ("employment_type", "emp_id", "emp_types"),
    ("industry", "industry_id", "industry"),
    ("location", "location_id", "locations"),
    ("job_level", "job_level_id", "job_level"),
)
DIMENSION_NAMES = tuple(d for d, _, _ in DIMENSIONS)
ID_COLUMN = {d: c for d, c, _ in DIMENSIONS}

# Posting fields as extracted from a card and its detail page, before typing.
POSTING_FIELDS = (
    ("title", StringType()),
    ("posting_date", StringType()),
    ("closing_date", StringType()),
    ("job_id", StringType()),
    ("categories", ArrayType(StringType())),
    ("industry", StringType()),
    ("emp_types", ArrayType(StringType())),
    ("working_hours", StringType()),
    ("shift_pattern", StringType()),
    ("salary", StringType()),
    ("job_level", StringType()),
    ("years_of_exp", StringType()),
    ("vacancies", StringType()),
)

PROGRESS = _schema(
    ("run_id", LongType()),
    ("start_page", IntegerType()),
    ("stop_page", IntegerType()),
    ("total_pages", IntegerType()),
    ("window_start", IntegerType()),
    ("window_end", IntegerType()),
    ("current_page", IntegerType()),
    ("pages_due", LongType()),
    ("finished", BooleanType()),
)


def dimension_table(id_column: str) -> StructType:
    return _schema((id_column, LongType()), ("label", StringType()))


def link_table(id_column: str) -> StructType:
    return _schema(("job_id", StringType()), (id_column, LongType()))


# The store the ingest writes: the job table, five dimensions, their five
# link tables, and rejects.
STORE_TABLES = {
    "job": JOB,
    **{d: dimension_table(c) for d, c, _ in DIMENSIONS},
    **{f"assoc_job_{d}": link_table(c) for d, c, _ in DIMENSIONS},
    "rejects": REJECTS,
}


def ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
