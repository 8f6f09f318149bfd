SELECT DISTINCT login_name, fio
FROM {{rls_employment_head}} e
JOIN employees USING (fio)
