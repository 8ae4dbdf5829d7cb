-- Every non-empty record of every distinct file as a list of fields. The header is record 0.
WITH cut AS (
    SELECT DISTINCT file_id, batch_id,
           regexp_extract_all(content || chr(10), '(?:"(?:[^"]|"")*"|[^",\n][^,\n]*?)?(?:,|\r?\n)') AS cells
    FROM crawl_files
), placed AS (
    SELECT file_id, batch_id, place, regexp_replace(cell, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(cell, chr(10)))
               OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM (SELECT file_id, batch_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM cut)
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no, batch_id,
       list(IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) ORDER BY place) AS fields
FROM placed
GROUP BY file_id, batch_id, line
HAVING list(field) != ['']
