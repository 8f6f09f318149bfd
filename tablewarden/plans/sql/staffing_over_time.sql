WITH states AS (
    SELECT *
    FROM (SELECT *, unnest(['2025-02-01 00:00:00+00', '2025-03-01 00:00:00+00',
                            '2025-04-01 00:00:00+00'])::TIMESTAMPTZ AS as_of
          FROM {{key_touches}} t)
    WHERE step = 0 OR changed_on <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, fio, dept_no, position ORDER BY seq DESC NULLS LAST, step DESC) = 1
)
SELECT as_of, dept_name, count(*) AS n_assignments, count(DISTINCT fio) AS n_people,
       coalesce(sum(share), 0)::DECIMAL(16, 2) AS total_share
FROM states
WHERE step <> 1 AND dept_name IS NOT NULL
GROUP BY ALL
