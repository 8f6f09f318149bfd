SELECT e.*
FROM employment e LEFT JOIN departments USING (dept_name, dept_no)
WHERE (descriptor = 'Seasonal'
       AND CASE WHEN positions_total > 0 THEN 5 * positions_occupied > 4 * positions_total
                WHEN positions_total < 0 THEN 5 * positions_occupied < 4 * positions_total END) IS NOT TRUE
