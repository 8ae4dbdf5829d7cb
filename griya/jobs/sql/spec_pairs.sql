-- Each raw record with its pairs, or null if it is malformed. A token's shape is `i` for an item and `?` for a stray.
WITH tokenised AS (
    SELECT *,
           regexp_extract_all(spesifikasi, $$(?s)'(?:[^'\\\r\n]|\\.)*'|"(?:[^"\\\r\n]|\\.)*"|None|\S$$) AS tokens,
           array_to_string(list_transform(tokens, lambda t:
               CASE WHEN length(t) > 1 THEN 'i' WHEN contains('[](),', t) THEN t ELSE '?' END), '') AS shape,
           regexp_full_match('[' || regexp_replace(shape[2:], '\[(i,)*i?\]|\(((i,)+i?)?\)', 'p', 'g'), '\[(p,)*p?\]')
               AND shape[1] = '[' AS well_formed
    FROM raw_listings
), decoded AS (
    SELECT *, list_transform(tokens, lambda t: CASE WHEN t[1] IN ('''', '"') THEN coalesce(array_to_string(
               list_transform(regexp_extract_all(t[2:-2], '(?s)\\x..|\\u....|\\U........|\\.|[^\\]+'), lambda piece:
                   CASE WHEN piece[1] != '\' THEN piece
                        WHEN length(piece) > 2 THEN chr(try_cast('0x' || piece[3:] AS INTEGER))
                        ELSE translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9)) END), ''), '') END) AS items
    FROM tokenised
)
SELECT * EXCLUDE (tokens, shape, well_formed, items),
       CASE WHEN well_formed THEN list_transform(
           list_filter(range(2, len(tokens)), lambda n: shape[n] IN ('[', '(')),
           lambda n: {key: items[n + 1], value: IF(shape[n + 1:n + 3] = 'i,i', items[n + 3], NULL)}) END AS pairs,
       list_transform(pairs, lambda pair: replace(lower(pair.key), ' ', '_')) AS names
FROM decoded
