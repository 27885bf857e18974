SELECT *, CAST(try_strptime(substr("DATE", 1, 10), '%Y-%m-%d') AS DATE) AS d FROM inspections
