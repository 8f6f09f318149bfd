SELECT dept_name, dept_no, count(DISTINCT fio) AS n_people,
       coalesce(sum(share), 0)::DECIMAL(16, 2) AS total_share,
       (min(positions_occupied) - total_share)::DECIMAL(17, 2) AS unexplained_posts,
       (min(positions_total) - total_share)::DECIMAL(17, 2) AS open_posts,
       coalesce(bool_or(fio = head_fio), false) AS head_assigned
FROM departments LEFT JOIN employment USING (dept_name, dept_no)
GROUP BY dept_name, dept_no
