WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT row, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts
),
repeated AS (
    SELECT row, start FROM windows QUALIFY count(*) OVER (PARTITION BY row, three) > 1
),
covered AS (
    SELECT row, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row, unnest([start, start + 1, start + 2]) AS place FROM repeated)
    GROUP BY row
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM lined LEFT JOIN covered USING (row)
