-- The base rules on every text. A match ends where the text between the matches and the matches so far add up to.
WITH rules(place, kind, pattern, measured_group, min_length) AS (
    VALUES
        (1, 'assign', '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2, 6),
        (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
        (3, 'hex', '[0-9a-f]+', 0, 24)
), searched AS (
    SELECT doc_id, unnest(['assign', 'access', 'hex']) AS kind,
        unnest([translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text, text]) AS text
    FROM documents
), matches AS (
    SELECT doc_id, place, kind, min_length,
        generate_subscripts(regexp_extract_all(text, pattern), 1) AS number,
        length(unnest(regexp_split_to_array(text, pattern))) AS skipped,
        length(unnest(regexp_extract_all(text, pattern))) AS matched,
        length(unnest(regexp_extract_all(text, pattern, measured_group))) AS measured
    FROM searched JOIN rules USING (kind)
), findings AS (
    SELECT *, sum(skipped + matched) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM matches
    QUALIFY measured >= min_length
), spans AS (
    SELECT doc_id, kind, place, stop - matched AS start, concat_ws(':', kind, stop - matched, stop) AS span
    FROM findings
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(span, ',' ORDER BY start, place), '')) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
