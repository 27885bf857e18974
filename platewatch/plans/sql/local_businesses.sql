-- with: street_words
SELECT b.business_id, b.name, a.address, concat_ws(' ', b.name, a.address) AS match_key,
       list_filter(regexp_extract_all(b.full_address, '[0-9]+'), lambda x: length(x) = 5)[-1] AS zip5
FROM businesses b JOIN (
  SELECT t.business_id, string_agg(coalesce(w.word, t.tok), ' ' ORDER BY t.pos) AS address
  FROM (SELECT business_id, unnest(regexp_extract_all(upper(full_address), '\S+')) AS tok,
               generate_subscripts(regexp_extract_all(upper(full_address), '\S+'), 1) AS pos
        FROM businesses WHERE city = 'Las Vegas') t
  LEFT JOIN street_words w ON w.short = t.tok GROUP BY t.business_id) a ON a.business_id = b.business_id
WHERE b.city = 'Las Vegas'
