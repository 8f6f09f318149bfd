WITH parsed AS (
    SELECT id, regexp_extract(
        change,
        '(?s)^\((.*?),([0-9]{1,9}),(.*?)\) ($|(?:fio|dept_name|dept_no|share|position|descriptor): '')',
        ['fio', 'dept_no', 'position', 'next']) AS found
    FROM audit_log
)
SELECT id, k.fio, k.dept_no::INTEGER AS dept_no, k.position, k.next = '' AS is_noop
FROM (SELECT id, CASE WHEN found.dept_no <> '' THEN found END AS k FROM parsed)
