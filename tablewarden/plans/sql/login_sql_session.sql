WITH logins(login_name) AS (VALUES ('hr_owner'), ('hq_chief'), ('svc_sync')),
uses(statement_no, object_name, column_name) AS (
    VALUES (1, 'departments', 'wage_fund'),
           (2, 'employment', 'share'), (2, 'employment', 'dept_name'), (2, 'employment', 'dept_no'),
           (2, 'departments', 'dept_name'), (2, 'departments', 'dept_no'),
           (3, 'employees', 'fio'), (3, 'employment', 'fio'), (3, 'employment', 'position'),
           (4, 'auth_user', 'login_name')
), verdicts AS (
    SELECT l.login_name, statement_no, bool_and(l.login_name = 'hr_owner' OR p.login_name IS NOT NULL) AS allowed
    FROM logins l CROSS JOIN uses u
    LEFT JOIN {{named_privileges}} p ON p.login_name = l.login_name AND p.object_name = u.object_name
         AND p.privilege = 'select' AND p.column_name IN (u.column_name, '*')
    GROUP BY ALL
), jobs AS (
    SELECT * FROM {{visible_assignments}} a UNION SELECT 'hr_owner', * FROM employment
), units AS (
    SELECT login_name, dept_name, dept_no FROM {{visible_departments}} d
    UNION SELECT 'hr_owner', dept_name, dept_no FROM departments
), terms AS (
    SELECT login_name, 1 AS statement_no, wage_fund AS term FROM units JOIN departments USING (dept_name, dept_no)
    UNION ALL SELECT login_name, 2, share FROM jobs JOIN units USING (login_name, dept_name, dept_no)
    UNION ALL SELECT login_name, 3, 1 FROM {{secure_employees}} e
              ANTI JOIN (SELECT * FROM jobs WHERE position = 'Technician') USING (login_name, fio)
    UNION ALL SELECT login_name, 4, (SELECT count(*) FROM auth_user) FROM logins
)
SELECT login_name, statement_no, CASE WHEN allowed THEN coalesce(sum(term), 0) END::DECIMAL(24, 2) AS value
FROM verdicts LEFT JOIN terms USING (login_name, statement_no)
GROUP BY login_name, statement_no, allowed
UNION ALL
SELECT login_name, 5, NULL FROM logins
