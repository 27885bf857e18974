-- with: insp_dated
SELECT SERIAL_NUMBER AS serial_number, RESTAURANT_PERMIT AS permit, d AS inspection_date,
       INSPECTION_TYPE AS inspection_type, INSPECTION_DEMERITS AS demerits, GRADE AS grade,
       CASE WHEN VIOLATIONS IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_transform(string_split(VIOLATIONS, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END
         AS violations,
       RECORD_UPDATED AS record_updated
FROM insp_dated WHERE d IS NOT NULL
