"""DuckDB SQL that states the expected result of some jobs, used by tests.

Each statement reads the tables as views under their own names.  Only jobs
whose result plain SQL can state without parsing HTML are here; the HTML jobs
are checked against hand-built pages and round trips instead.
"""

# One stored row per job key: the latest last_updated, ties to the greatest
# job_id, then url.
_CURRENT_JOBS = """
current_jobs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY upper(trim(job_id))
            ORDER BY last_updated DESC, job_id DESC, url DESC) AS rn
        FROM stored_job)
    WHERE rn = 1
)"""

_LABELS = """
labels AS (SELECT DISTINCT dimension, label_id, label FROM dimension_label)"""

_CHANGES = """
changes AS (
    SELECT dimension, old_id, new_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dimension, old_id ORDER BY requested_at DESC, new_id DESC) AS rn
        FROM label_rekeys)
    WHERE rn = 1
)"""

JOBS_BY_INDUSTRY = """
SELECT j.job_id, j.url, CAST(1 AS BIGINT) AS old_industry_id, d.label AS old_desc
FROM stored_job j
JOIN job_link l ON l.job_id = j.job_id AND l.dimension = 'industry' AND l.label_id = 1
JOIN dimension_label d ON d.dimension = 'industry' AND d.label_id = 1
"""

INDUSTRY_COUNT = "SELECT count(*) AS n FROM dimension_label WHERE dimension = 'industry'"

FOREIGN_KEY_CHECK = """
WITH l AS (SELECT job_id, dimension, label_id, count(*) AS n FROM job_link GROUP BY ALL)
SELECT job_id, dimension, label_id, 'job' AS missing, n FROM l
WHERE NOT EXISTS (SELECT 1 FROM stored_job s WHERE s.job_id = l.job_id)
UNION ALL
SELECT job_id, dimension, label_id, 'label' AS missing, n FROM l
WHERE NOT EXISTS (SELECT 1 FROM dimension_label d WHERE d.dimension = l.dimension AND d.label_id = l.label_id)
"""

PRIMARY_KEY_CHECK = """
SELECT 'stored_job' AS table_name, job_id AS row_key, count(*) AS n
FROM stored_job GROUP BY job_id HAVING count(*) > 1
UNION ALL
SELECT 'dimension_label', dimension || '|' || label_id, count(*)
FROM dimension_label GROUP BY dimension, label_id HAVING count(*) > 1
UNION ALL
SELECT 'job_link', job_id || '|' || dimension || '|' || label_id, count(*)
FROM job_link GROUP BY job_id, dimension, label_id HAVING count(*) > 1
"""

EXISTS_FLAG = """
SELECT DISTINCT l.job_id, EXISTS (SELECT 1 FROM stored_job s WHERE s.job_id = l.job_id) AS "exists"
FROM job_link l
"""

KEYED_LOOKUP = """
SELECT min(label_id) AS label_id FROM dimension_label
WHERE dimension = 'industry' AND label = 'Café'
HAVING min(label_id) IS NOT NULL
"""

KEYED_UPDATE = f"""
WITH {_CHANGES}
SELECT l.job_id, l.dimension, coalesce(c.new_id, l.label_id) AS label_id
FROM job_link l LEFT JOIN changes c ON c.dimension = l.dimension AND c.old_id = l.label_id
"""

CASCADE_REKEY = f"""
WITH {_CHANGES}
SELECT d.dimension, coalesce(c.new_id, d.label_id) AS label_id, d.label
FROM dimension_label d LEFT JOIN changes c ON c.dimension = d.dimension AND c.old_id = d.label_id
"""

RECAPTURE_COUNTS = """
SELECT url, count(*) AS captures, count(*) FILTER (WHERE html IS NULL) AS failed,
       count(DISTINCT fetched_at) AS distinct_times, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, count(DISTINCT run_id) AS runs
FROM detail_pages GROUP BY url
"""

DETAIL_PAGE_SCAN = """
SELECT url, run_id, html, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) AS rn
    FROM detail_pages WHERE html IS NOT NULL)
WHERE rn = 1
"""

LISTING_PAGE_SCAN = "SELECT DISTINCT page_no, run_id, url, html, fetched_at FROM listing_pages WHERE html IS NOT NULL"

TABLE_SCAN = "SELECT * FROM stored_job"

OPEN_POSTINGS_BY_DAY = f"""
WITH {_CURRENT_JOBS},
bounds AS (SELECT min(posting_date) AS lo, max(closing_date) AS hi FROM current_jobs),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT day, (SELECT count(*) FROM current_jobs j WHERE j.posting_date <= day AND day <= j.closing_date) AS open_jobs
FROM days
"""

POSTINGS_BY_MONTH_INDUSTRY = f"""
WITH {_CURRENT_JOBS}, {_LABELS},
links AS (
    SELECT DISTINCT l.job_id, l.label_id, d.label FROM job_link l
    JOIN labels d ON d.dimension = 'industry' AND l.dimension = 'industry' AND d.label_id = l.label_id)
SELECT CAST(date_trunc('month', j.posting_date) AS DATE) AS month, l.label_id AS industry_id,
       l.label AS industry, count(*) AS jobs
FROM current_jobs j LEFT JOIN links l ON l.job_id = j.job_id
GROUP BY ALL
"""

CLOSING_SOON = f"""
WITH {_CURRENT_JOBS}
SELECT job_id, title, closing_date, CAST(closing_date - DATE '2015-07-01' AS INTEGER) AS days_left
FROM current_jobs
WHERE closing_date >= DATE '2015-07-01' AND closing_date < DATE '2015-07-08'
"""

VACANCY_TOTALS_BY_LEVEL = f"""
WITH {_CURRENT_JOBS}, {_LABELS},
links AS (
    SELECT DISTINCT l.job_id, l.label_id, d.label FROM job_link l
    JOIN labels d ON d.dimension = 'job_level' AND l.dimension = 'job_level' AND d.label_id = l.label_id)
SELECT l.label_id, l.label, count(*) AS jobs, sum(CAST(j.vacancies AS BIGINT)) AS vacancies
FROM current_jobs j JOIN links l ON l.job_id = j.job_id
GROUP BY ALL
"""

JOB_KEY_COLLISIONS = """
SELECT upper(trim(job_id)) AS job_key, list_sort(list(DISTINCT job_id)) AS spellings, count(*) AS rows
FROM stored_job GROUP BY 1 HAVING count(DISTINCT job_id) > 1
"""

LABEL_USAGE_COUNTS = f"""
WITH {_LABELS}
SELECT d.dimension, d.label_id, d.label,
       (SELECT count(DISTINCT l.job_id) FROM job_link l
        WHERE l.dimension = d.dimension AND l.label_id = d.label_id
          AND l.job_id IN (SELECT job_id FROM stored_job)) AS jobs
FROM labels d
"""

TOP_CATEGORIES = f"""
WITH usage AS ({LABEL_USAGE_COUNTS})
SELECT CAST(row_number() OVER (ORDER BY jobs DESC, label ASC, label_id ASC) AS INTEGER) AS rank,
       label_id, label, jobs
FROM usage WHERE dimension = 'job_category'
ORDER BY rank LIMIT 10
"""

ORACLE: dict[str, str] = {
    "jobs_by_industry": JOBS_BY_INDUSTRY,
    "industry_count": INDUSTRY_COUNT,
    "foreign_key_check": FOREIGN_KEY_CHECK,
    "primary_key_check": PRIMARY_KEY_CHECK,
    "exists_flag": EXISTS_FLAG,
    "keyed_lookup": KEYED_LOOKUP,
    "keyed_update": KEYED_UPDATE,
    "cascade_rekey": CASCADE_REKEY,
    "recapture_counts": RECAPTURE_COUNTS,
    "detail_page_scan": DETAIL_PAGE_SCAN,
    "listing_page_scan": LISTING_PAGE_SCAN,
    "table_scan": TABLE_SCAN,
    "open_postings_by_day": OPEN_POSTINGS_BY_DAY,
    "postings_by_month_industry": POSTINGS_BY_MONTH_INDUSTRY,
    "closing_soon": CLOSING_SOON,
    "vacancy_totals_by_level": VACANCY_TOTALS_BY_LEVEL,
    "job_key_collisions": JOB_KEY_COLLISIONS,
    "label_usage_counts": LABEL_USAGE_COUNTS,
    "top_categories": TOP_CATEGORIES,
}
