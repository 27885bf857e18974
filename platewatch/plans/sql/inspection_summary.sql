-- with: insp_dated, insp_summary
SELECT permit, n, first_date, last_date FROM insp_summary
