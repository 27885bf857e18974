SELECT short, arg_max(word, rn) AS word FROM (
  SELECT regexp_replace(SHORT, '^\s+|\s+$', '', 'g') AS short, regexp_replace("FULL", '^\s+|\s+$', '', 'g') AS word,
         row_number() OVER () AS rn
  FROM abbreviations)
WHERE short <> '' GROUP BY short
