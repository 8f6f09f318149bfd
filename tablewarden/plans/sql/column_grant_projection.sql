WITH held AS (
    SELECT login_name, list(column_name) AS names
    FROM {{effective_privileges}} p
    WHERE object_name = 'departments' AND privilege = 'select'
    GROUP BY login_name
), reads AS (
    SELECT login_name, coalesce(names, []) AS names,
           unnest(['directory', 'fund_filter', 'everything']) AS request,
           unnest([['dept_name', 'dept_no', 'head_fio'],
                   ['dept_name', 'wage_fund'],
                   ['dept_name', 'dept_no', 'head_fio', 'positions_total', 'wage_fund', 'positions_occupied']]) AS used
    FROM (SELECT DISTINCT login_name FROM role_members) LEFT JOIN held USING (login_name)
), verdicts AS (
    SELECT login_name, request,
           string_agg(name, ',' ORDER BY name) FILTER (NOT list_has_any(names, ['*', name])) AS missing
    FROM (SELECT *, unnest(used) AS name FROM reads)
    GROUP BY ALL
)
SELECT login_name, request, missing IS NULL AS allowed, coalesce(missing, '') AS missing_columns FROM verdicts
