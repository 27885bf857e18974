SELECT SERIAL_NUMBER, RESTAURANT_PERMIT, "DATE", INSPECTION_TYPE, INSPECTION_DEMERITS, GRADE, VIOLATIONS,
       RECORD_UPDATED
FROM (SELECT *, row_number() OVER (PARTITION BY SERIAL_NUMBER ORDER BY RECORD_UPDATED DESC) AS rn FROM inspections)
WHERE rn = 1
