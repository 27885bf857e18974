SELECT e.PERMIT_NUMBER AS permit, e.ADDRESS AS raw_address,
       CASE WHEN e.ADDRESS IS NULL THEN NULL ELSE coalesce(n.addr, '') END AS address
FROM establishments e LEFT JOIN (
  SELECT t.permit, string_agg(coalesce(w.word, t.tok), ' ' ORDER BY t.pos) AS addr
  FROM (SELECT PERMIT_NUMBER AS permit, unnest(regexp_extract_all(upper(ADDRESS), '\S+')) AS tok,
               generate_subscripts(regexp_extract_all(upper(ADDRESS), '\S+'), 1) AS pos FROM establishments) t
  LEFT JOIN street_words w ON w.short = t.tok GROUP BY t.permit) n ON n.permit = e.PERMIT_NUMBER
