WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (
    SELECT row, doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
),
counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (SELECT coalesce(sum(n), 0) + 0.1::DOUBLE * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row, doc_id, held_out
