WITH
split AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM split),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
training AS (SELECT coalesce(sum(uses), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, total AS train_tokens,
    sum(log10((coalesce(uses, 0) + 0.5)::DOUBLE / (total + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), training
GROUP BY doc_id, held_out, total
