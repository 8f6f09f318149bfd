SELECT *
FROM department_feed
WHERE head_fio IS NULL
   OR (dept_no BETWEEN 1 AND 3 AND wage_fund > 2000000 AND positions_occupied <= positions_total)
