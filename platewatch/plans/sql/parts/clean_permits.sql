SELECT e.PERMIT_NUMBER AS id, e.NAME AS long_name, e.LOCATION_NAME AS short_name, a.address, e.LATITUDE AS lat,
       e.LONGITUDE AS "long", e.CITY_NAME AS district, e.ZIP_CODE AS zip, e.CURRENT_GRADE AS grade,
       e.CURRENT_DEMERITS AS demerits, e.SEARCH_TEXT AS search_text, r.vio_per_year,
       r.four_band AS four_scale_stars, r.five_band AS five_scale_stars
FROM establishments e JOIN permit_rates r ON r.permit = e.PERMIT_NUMBER
JOIN permit_addresses a ON a.permit = e.PERMIT_NUMBER
