"""Reference SQL (DuckDB dialect) for the ERP dimension jobs, used to check them.

Latest versions are found with window maxima here, where the Spark plans use a
grouped aggregate joined back; the company branches are spelled out one by one.
"""

# Modification text parsed as yyyy-MM-ddTHH:mm:ss.fffffff and rounded half up to the microsecond.
MODIFIED_EXPR = """
CASE WHEN regexp_full_match(substr(SystemModifiedAt, 1, 27), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{7}')
     THEN try_strptime(substr(SystemModifiedAt, 1, 26), '%Y-%m-%dT%H:%M:%S.%f')
          + CASE WHEN substr(SystemModifiedAt, 27, 1) >= '5' THEN INTERVAL 1 MICROSECOND
                 ELSE INTERVAL 0 MICROSECOND END
END"""

# The same with fewer fraction digits, or none, and perhaps a Z behind them.
FULL_TEXT = """(CASE WHEN regexp_full_match(substr(SystemModifiedAt, 1, 27), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,7})?Z?')
     THEN substr(SystemModifiedAt, 1, 19) || '.' || rpad(regexp_extract(substr(SystemModifiedAt, 20, 8), '\\d+'), 7, '0') END)"""

ACCOUNT_VERSION_MAXIMA_SQL = f"""
SELECT company, "No", max({MODIFIED_EXPR.replace('SystemModifiedAt', FULL_TEXT)}) AS max_modified,
       max(timezone('UTC', adf_pipeline_run_time)) AS max_run_time, count(*) AS versions
FROM account_versions GROUP BY company, "No"
"""


def latest_versions_cte(table: str, name: str, ordered: bool) -> str:
    """CTE ``name``: the latest distinct rows per (company, No) of ``table``."""
    if ordered:
        keep = """modified IS NOT DISTINCT FROM max(modified) OVER k
                  AND run = max(run) FILTER (WHERE modified IS NOT DISTINCT FROM top_modified) OVER k"""
        pre = ", max(modified) OVER (PARTITION BY company, \"No\") AS top_modified"
    else:
        keep = "modified = max(modified) OVER k AND run = max(run) OVER k"
        pre = ""
    return f"""
{name}_parsed AS (
    SELECT *, {MODIFIED_EXPR} AS modified, timezone('UTC', adf_pipeline_run_time) AS run FROM {table}
),
{name}_ranked AS (SELECT *{pre} FROM {name}_parsed),
{name} AS (
    SELECT DISTINCT * EXCLUDE (run{', top_modified' if ordered else ''}) FROM {name}_ranked
    WINDOW k AS (PARTITION BY company, "No")
    QUALIFY {keep}
)"""


ACCOUNT_LATEST_VERSIONS_SQL = "WITH " + latest_versions_cte("account_versions", "latest", False) + """
SELECT company, "No", SystemModifiedAt, timezone('UTC', adf_pipeline_run_time) AS adf_pipeline_run_time,
       "Name", Search_Name, Income_Balance, Account_Category, Account_Subcategory_Descript, Account_Type,
       modified
FROM latest
"""


def account_dimension_sql(ordered: bool = False, precedence: bool = False) -> str:
    def branch(n: int) -> str:
        reg = "account_registry a" + ("" if n == 1 else f" WHERE a.source = 'company{n}_accounts'")
        if precedence and n > 1:
            reg += f""" AND NOT EXISTS (
                SELECT 1 FROM account_registry r
                WHERE lower(rtrim(r.gl_account_no)) = lower(rtrim(a.gl_account_no))
                  AND regexp_full_match(r.source, 'company\\d+_accounts')
                  AND CAST(regexp_extract(r.source, 'company(\\d+)_accounts', 1) AS INTEGER) < {n})"""
        join = "JOIN" if n == 1 else "LEFT JOIN"
        return f"""
    SELECT l.company, l."No", l.SystemModifiedAt, l.adf_pipeline_run_time, l."Name", l.Search_Name,
           l.Income_Balance, l.Account_Category, l.Account_Subcategory_Descript, l.Account_Type, l.modified,
           a.gl_account_no, a.source
    FROM (SELECT * FROM {reg}) a
    {join} (SELECT * FROM latest WHERE company = 'company{n}') l
      ON lower(rtrim(a.gl_account_no)) = lower(rtrim(l."No"))"""
    branches = " UNION ".join(branch(n) for n in (1, 2, 3, 4))
    return "WITH " + latest_versions_cte("account_versions", "latest", ordered) + f""",
combined AS ({branches})
SELECT gl_account_no,
       coalesce(Search_Name, 'Not Available') AS display_name,
       coalesce(Income_Balance, 'Not Available') AS income_balance,
       coalesce(CASE WHEN rtrim(Account_Category) = '' THEN NULL ELSE Account_Category END,
                'Not Available') AS account_category,
       coalesce(CASE WHEN rtrim(Account_Subcategory_Descript) = '' THEN NULL ELSE Account_Subcategory_Descript END,
                'Not Available') AS account_subcategory,
       coalesce(Account_Type, 'Not Available') AS account_type,
       coalesce(modified, TIMESTAMP '9999-01-01 00:00:00') AS last_modified_datetime,
       coalesce(CASE WHEN SystemModifiedAt IS NULL THEN NULL ELSE substr(SystemModifiedAt, 28, 34) END,
                'Not Available') AS last_modified_datetime_utc_offset,
       TIMESTAMP '2024-03-01 02:00:00' AS dw_insert_timestamp
FROM combined
"""


def job_dimension_sql(ordered: bool = False) -> str:
    def branch(n: int) -> str:
        customers = (f"(SELECT DISTINCT customer_no FROM customer_registry WHERE source IN "
                     f"('company{n}_gl_entries', 'company{n}_customer', 'company{n}_job_card'))")
        return f"""
    SELECT j.task_guid AS job_identifier, 'Company{n}' AS source_origin, j.job_no AS source_code,
           l.Description, c1.customer_no AS bill_to, c2.customer_no AS sell_to,
           d1.code AS company_code, d2.code AS division_code, l.Status, l.Creation_Date, l.Ending_Date,
           l.SystemModifiedAt, l.modified
    FROM job_registry j
    LEFT JOIN (SELECT * FROM latest WHERE company = 'company{n}') l
      ON lower(rtrim(j.job_no)) = lower(rtrim(l."No"))
    LEFT JOIN {customers} c1 ON lower(rtrim(c1.customer_no)) = lower(rtrim(l.Bill_to_Customer_No))
    LEFT JOIN {customers} c2 ON lower(rtrim(c2.customer_no)) = lower(rtrim(l.Sell_to_Customer_No))
    LEFT JOIN (SELECT DISTINCT code FROM dimension_registry WHERE dimension_code = 'ENTITY') d1
      ON lower(rtrim(d1.code)) = lower(rtrim(l.Global_Dimension_1_Code))
    LEFT JOIN (SELECT DISTINCT code FROM dimension_registry WHERE dimension_code = 'DIVISION') d2
      ON lower(rtrim(d2.code)) = lower(rtrim(l.Global_Dimension_2_Code))
    WHERE j.source IN ('company{n}_gl_entries', 'company{n}_job_card')"""
    branches = " UNION ".join(branch(n) for n in (1, 2))
    return "WITH " + latest_versions_cte("job_card_versions", "latest", ordered) + f""",
combined AS ({branches})
SELECT job_identifier, source_origin, source_code,
       CASE WHEN trim(Description) <> '' THEN Description END AS job_description,
       coalesce(bill_to, 'Not Available') AS bill_to_customer_number,
       coalesce(sell_to, 'Not Available') AS sell_to_customer_number,
       coalesce(company_code, 'Not Available') AS company_code,
       coalesce(division_code, 'Not Available') AS division_code,
       CASE WHEN trim(Status) <> '' THEN Status END AS job_status,
       CASE WHEN trim(Creation_Date) <> '' THEN Creation_Date END AS created_at,
       CASE WHEN trim(Ending_Date) <> '' THEN Ending_Date END AS ended_at,
       coalesce(modified, TIMESTAMP '9999-01-01 00:00:00') AS last_modified_at,
       coalesce(CASE WHEN SystemModifiedAt IS NULL THEN NULL ELSE substr(SystemModifiedAt, 28, 34) END,
                'Not Available') AS last_modified_utc_offset,
       TIMESTAMP '2024-03-01 02:00:00' AS dw_insert_timestamp
FROM combined
"""


ACCOUNT_DIMENSION_SQL = account_dimension_sql()
ACCOUNT_DIMENSION_PRECEDENCE_SQL = account_dimension_sql(precedence=True)
ACCOUNT_DIMENSION_ORDERED_SQL = account_dimension_sql(ordered=True)
JOB_DIMENSION_SQL = job_dimension_sql()
JOB_DIMENSION_ORDERED_SQL = job_dimension_sql(ordered=True)

JOB_REFERENCE_GAPS_SQL = "WITH " + latest_versions_cte("job_card_versions", "latest", True) + """,
used AS (
    SELECT company, "No", modified, unnest(['Bill_to_Customer_No', 'Sell_to_Customer_No', 'Global_Dimension_1_Code', 'Global_Dimension_2_Code']) AS field,
           unnest([Bill_to_Customer_No, Sell_to_Customer_No, Global_Dimension_1_Code, Global_Dimension_2_Code]) AS text
    FROM latest WHERE company IN ('company1', 'company2')
)
SELECT company, field, upper(rtrim(coalesce(text, ''))) AS code, count(DISTINCT "No") AS job_cards, max(modified) AS last_modified
FROM used u
WHERE CASE field
      WHEN 'Global_Dimension_1_Code' THEN NOT EXISTS (SELECT 1 FROM dimension_registry WHERE dimension_code = 'ENTITY' AND lower(rtrim(code)) = lower(rtrim(u.text)))
      WHEN 'Global_Dimension_2_Code' THEN NOT EXISTS (SELECT 1 FROM dimension_registry WHERE dimension_code = 'DIVISION' AND lower(rtrim(code)) = lower(rtrim(u.text)))
      ELSE NOT EXISTS (SELECT 1 FROM customer_registry WHERE source IN (u.company || '_gl_entries', u.company || '_customer', u.company || '_job_card')
                       AND lower(rtrim(customer_no)) = lower(rtrim(u.text))) END
GROUP BY ALL
"""

REFERENCE_SQL = {
}
