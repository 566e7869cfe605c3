"""Reference SQL (DuckDB dialect) for the shared derivations, used to test the jobs.

The statements read views named after the stored tables (postings, industry_map,
denied_postings, posting_updates). Fragments here are common table expressions that
the per-query statements build on.
"""

# Unicode whitespace as a regex class body, the same set the Spark expressions use.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# postings with a row id, and whether categories is blank.
POSTINGS_CTE = f"""
p AS (
  SELECT *, row_number() OVER () AS rid,
         (categories IS NULL OR regexp_matches(categories, '^{WS}*$')) AS is_blank
  FROM postings
)"""

# One row per kept JSON element: (rid, job id, element index, converted id or NULL, name).
ELEMENTS_CTE = POSTINGS_CTE + f""",
arr AS (
  SELECT rid, metadata_jobPostId,
         CASE WHEN json_valid(categories) AND json_type(categories::JSON) = 'ARRAY'
              THEN categories::JSON END AS j
  FROM p
),
el AS (
  SELECT rid, metadata_jobPostId, i, json_extract(j, CAST(i AS INTEGER)) AS e
  FROM arr, (SELECT unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i)
  WHERE j IS NOT NULL
),
kept AS (
  SELECT rid, metadata_jobPostId, i,
         json_extract(e, '$.id') AS id, json_extract(e, '$.category') AS name
  FROM el
  WHERE json_type(e) = 'OBJECT'
    AND json_extract(e, '$.id') IS NOT NULL AND json_type(json_extract(e, '$.id')) <> 'NULL'
    AND json_extract(e, '$.category') IS NOT NULL AND json_type(json_extract(e, '$.category')) <> 'NULL'
),
conv AS (
  SELECT rid, metadata_jobPostId, i,
         CASE json_type(id)
           WHEN 'BIGINT' THEN try_cast(id::VARCHAR AS BIGINT)
           WHEN 'UBIGINT' THEN try_cast(id::VARCHAR AS BIGINT)
           WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(id::VARCHAR AS DOUBLE)) AS BIGINT)
           WHEN 'BOOLEAN' THEN CASE WHEN id::VARCHAR = 'true' THEN 1 ELSE 0 END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(id, '$'), '^\\s*[+-]?[0-9]+\\s*$')
                                    THEN try_cast(trim(json_extract_string(id, '$')) AS BIGINT) END
         END AS cid,
         CASE WHEN json_type(name) = 'VARCHAR' THEN json_extract_string(name, '$') ELSE name::VARCHAR END AS cname
  FROM kept
),
conv2 AS (
  SELECT rid, metadata_jobPostId, i,
         CASE WHEN cid BETWEEN -2147483648 AND 2147483647 THEN CAST(cid AS INTEGER) END AS category_id,
         regexp_replace(cname, '^{WS}+|{WS}+$', '', 'g') AS category_name
  FROM conv
),
bad AS (SELECT DISTINCT rid FROM conv2 WHERE category_id IS NULL),
links AS (
  SELECT c.rid, c.metadata_jobPostId,
         CAST(row_number() OVER (PARTITION BY c.rid ORDER BY c.i) - 1 AS INTEGER) AS category_pos,
         c.category_id, c.category_name
  FROM conv2 c ANTI JOIN bad b ON c.rid = b.rid
)"""

# Links, the dimension, the bridge and the dimension's industry.
MAPPING_CTE = ELEMENTS_CTE + """,
dim AS (SELECT DISTINCT category_id, category_name FROM links),
bridge AS (
  SELECT metadata_jobPostId AS job_id, category_id, CAST(min(category_pos) AS INTEGER) AS category_pos
  FROM links GROUP BY ALL
),
mapping AS (
  SELECT d.category_id, d.category_name, coalesce(m.industry, 'Other / Miscellaneous') AS industry
  FROM dim d LEFT JOIN industry_map m ON d.category_name = m.category_name
),
jobs AS (SELECT * EXCLUDE (categories, rid, is_blank) FROM p),
sector_links AS (
  SELECT b.job_id, b.category_id, m.category_name, m.industry AS sector
  FROM bridge b JOIN mapping m ON b.category_id = m.category_id
),
sector_job_links AS (
  SELECT s.job_id, s.category_id, s.sector, j.status_jobStatus
  FROM sector_links s JOIN jobs j ON s.job_id = j.metadata_jobPostId
)"""


def clean_sql(expr: str) -> str:
    """The text-cleaning rule as a DuckDB expression over ``expr``."""
    cls = r"\t-\r\x1c-\x1f\x85\p{Z}"
    return (
        "regexp_replace(regexp_replace(regexp_replace("
        f"replace({expr}, '&', 'and'), '[^a-zA-Z0-9.{cls}]', '', 'g'), "
        f"'^{WS}+|{WS}+$', '', 'g'), '{WS}+', ' ', 'g')"
    )


HOURLY_SQL = r"\d+(\.\d+)?\s*(hour|hr|per hour|per hr)"
EXCLUDED_SQL = r"(parttime|part time|intern|temp|freelance|flexible|\d+(\.\d+)?\s*(hour|hr|per hour|per hr))"

POSTING_COLUMNS = (
    "metadata_jobPostId, title, postedCompany_name, categories, employmentTypes, status_jobStatus, "
    "minimumYearsExperience, salary_minimum, salary_maximum, average_salary, salary_type, occupationId, status_id, "
    "positionLevels, metadata_expiryDate, metadata_newPostingDate, metadata_originalPostingDate, "
    "metadata_isPostedOnBehalf, metadata_repostCount, metadata_totalNumberOfView, metadata_totalNumberJobApplication"
)

TIER_COLUMNS = (
    "metadata_jobPostId, title, postedCompany_name, categories, employmentTypes, status_jobStatus, "
    "minimumYearsExperience, salary_minimum, salary_maximum, average_salary, "
    "positionLevels, metadata_expiryDate, metadata_newPostingDate, metadata_originalPostingDate, "
    "metadata_isPostedOnBehalf, metadata_repostCount, metadata_totalNumberOfView, metadata_totalNumberJobApplication"
)

# Tier a before the salary cap and the deny list, then tiers a, b and c.
TIERS_CTE = POSTINGS_CTE + f""",
pre AS (
  SELECT * REPLACE ({clean_sql('title')} AS title, upper({clean_sql('postedCompany_name')}) AS postedCompany_name)
  FROM p
  WHERE NOT is_blank AND employmentTypes IN ('Permanent', 'Full Time', 'Contract')
),
pre2 AS (
  SELECT * FROM pre WHERE NOT coalesce(regexp_matches(title, '(?i){EXCLUDED_SQL}'), false)
),
tier_a AS (
  SELECT {TIER_COLUMNS} FROM pre2
  WHERE average_salary <= 400000 AND NOT isnan(average_salary)
    AND (metadata_jobPostId IS NULL OR metadata_jobPostId NOT IN
         (SELECT job_post_id FROM denied_postings WHERE job_post_id IS NOT NULL))
),
tier_b AS (SELECT * FROM tier_a WHERE minimumYearsExperience <= 40),
tier_c AS (SELECT * FROM tier_b WHERE average_salary >= 3000 AND NOT isnan(average_salary))"""

# Postings columns with their DuckDB kinds: 's' text, 'd' floating, 'o' other.
POSTING_KINDS = (
    ("metadata_jobPostId", "s"), ("title", "s"), ("postedCompany_name", "s"), ("categories", "s"),
    ("employmentTypes", "s"), ("status_jobStatus", "s"), ("minimumYearsExperience", "o"),
    ("salary_minimum", "d"), ("salary_maximum", "d"), ("average_salary", "d"), ("salary_type", "s"),
    ("occupationId", "s"), ("status_id", "o"), ("positionLevels", "s"), ("metadata_expiryDate", "s"),
    ("metadata_newPostingDate", "s"), ("metadata_originalPostingDate", "s"), ("metadata_isPostedOnBehalf", "o"),
    ("metadata_repostCount", "o"), ("metadata_totalNumberOfView", "o"), ("metadata_totalNumberJobApplication", "o"),
)


def missing_sql(col: str, kind: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if kind == "d" else f"({col} IS NULL)"


def distinct_value_sql(col: str, kind: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN {col} END" if kind == "d" else col

# Experience level of ``y`` years.
LEVEL_SQL = """CASE WHEN y IS NULL OR isnan(y) OR y <= -1 THEN 'Unknown' WHEN y <= 0 THEN 'No experience'
  WHEN y <= 2 THEN '0-2 years' WHEN y <= 5 THEN '3-5 years' WHEN y <= 8 THEN '6-8 years' WHEN y <= 10 THEN '9-10 years'
  WHEN y <= 15 THEN '11-15 years' WHEN y <= 20 THEN '16-20 years' WHEN y <= 30 THEN '21-30 years' ELSE '30+ years' END"""
