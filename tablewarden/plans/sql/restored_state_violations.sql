WITH latest AS {{latest_assignments}}
SELECT rule_name, count(*) AS n_violations
FROM (SELECT 'dept_name_required' AS rule_name FROM latest WHERE dept_name IS NULL
      UNION ALL SELECT 'share_required' FROM latest WHERE share IS NULL
      UNION ALL SELECT 'descriptor_required' FROM latest WHERE descriptor IS NULL
      UNION ALL SELECT 'share_range' FROM latest WHERE share <= 0 OR share > 1
      UNION ALL SELECT 'assignment_person' FROM latest ANTI JOIN employees USING (fio)
      UNION ALL SELECT 'assignment_department' FROM latest ANTI JOIN departments USING (dept_name, dept_no)
                WHERE dept_name IS NOT NULL
      UNION ALL SELECT 'share_limit' FROM latest GROUP BY fio
                HAVING sum(share) > CASE WHEN fio IN (SELECT head_fio FROM departments) THEN 1.00 ELSE 1.50 END)
GROUP BY rule_name
