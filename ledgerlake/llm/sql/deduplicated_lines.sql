-- DuckDB measures edit distance in bytes, so one edit of characters is spelled out by its three kinds.
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), firsts AS (
    SELECT line, length(line) AS size, min((doc_id, place)) AS seen
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line
), gapped AS (
    SELECT line, seen, gap, hash(line[:gap - 1] || line[gap + 1:]) AS rest
    FROM (SELECT *, unnest(generate_series(1, size)) AS gap FROM firsts)
), near AS (
    SELECT seen FROM gapped QUALIFY seen > min(seen) OVER (PARTITION BY rest, gap)
    UNION
    SELECT greatest(longer.seen, shorter.seen) FROM gapped longer JOIN firsts shorter ON rest = hash(shorter.line)
), judged AS (
    SELECT lines.*, firsts.line IS NOT NULL AND (firsts.seen != (doc_id, place) OR near.seen IS NOT NULL) AS goes
    FROM lines LEFT JOIN firsts ON firsts.line = lines.line LEFT JOIN near ON near.seen = firsts.seen
)
SELECT
    doc_id,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS text,
    count(line)::INT AS n_lines,
    (count(line) FILTER (goes))::INT AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
