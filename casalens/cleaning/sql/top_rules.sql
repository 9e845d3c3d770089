SELECT row_number() OVER (ORDER BY removed DESC, step)::INT AS position, step, removed,
    100.0 * removed / sum(removed) OVER () AS share_pct
FROM ${audit_counts}
WHERE removed > 0
QUALIFY position <= 6
