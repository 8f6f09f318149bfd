WITH sets AS (
    SELECT 'stored' AS row_set, dept_name, dept_no FROM departments
    UNION ALL SELECT 'with_feed', dept_name, dept_no FROM departments
    UNION ALL SELECT 'with_feed', dept_name, dept_no FROM department_feed
), sizes AS (
    SELECT row_set, 'old' AS key_name, dept_name IS NULL AS has_null, count(*) AS n
    FROM sets GROUP BY row_set, dept_name
    UNION ALL
    SELECT row_set, 'new', dept_name IS NULL OR dept_no IS NULL, count(*) FROM sets GROUP BY row_set, dept_name, dept_no
    UNION ALL
    SELECT *, true, 0 FROM (VALUES ('stored', 'old'), ('stored', 'new'), ('with_feed', 'old'), ('with_feed', 'new'))
)
SELECT row_set, key_name,
       (sum(n) FILTER (has_null))::BIGINT AS n_null_rows,
       count(*) FILTER (NOT has_null) AS n_keys,
       count(*) FILTER (NOT has_null AND n > 1) AS n_duplicate_keys,
       (sum(n) - n_null_rows - n_keys)::BIGINT AS n_surplus_rows,
       n_null_rows = 0 AND n_duplicate_keys = 0 AS is_valid
FROM sizes
GROUP BY row_set, key_name
