-- with: insp_dated, insp_summary, permit_rates
SELECT 'four' AS scale, four_band AS band, count(*) AS permits FROM permit_rates GROUP BY four_band
UNION ALL
SELECT 'five' AS scale, five_band AS band, count(*) AS permits FROM permit_rates GROUP BY five_band
