-- with: insp_dated, insp_summary, permit_rates
SELECT * FROM permit_rates
