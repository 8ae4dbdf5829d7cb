SELECT row_seq, pos::INTEGER AS pos, batch_id, pairs[pos].key AS keterangan, pairs[pos].value AS qty
FROM (SELECT *, unnest(range(least(len(pairs), 1), len(pairs) + 1)) AS pos FROM spec_pairs WHERE pairs IS NOT NULL)
