SELECT *
FROM (SELECT seq, action, fio,
             (SELECT count(*) FROM employment e WHERE e.fio = r.fio) AS n_assignments,
             (SELECT count(*) FROM departments WHERE head_fio = r.fio) AS n_headed
      FROM person_requests r
      WHERE action = 'delete' OR action = 'rename' AND (new_fio IS NULL OR new_fio <> fio))
WHERE n_assignments > 0 OR n_headed > 0
