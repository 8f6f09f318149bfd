SELECT fio, substr(fio, 5, 1) = '_' AS literal_underscore
FROM employees
WHERE starts_with(fio, 'Temp') AND fio <> 'Temp'
