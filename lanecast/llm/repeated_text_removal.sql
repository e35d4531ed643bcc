-- Every 400-byte window is counted. What lies before, between and after the repeated ones is kept.
-- Every run of 51 words is counted too. The words of the repeated ones, and the space between them, are passages.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), windows AS (
    SELECT doc_id, start, md5_number(data[start + 1 : start + 400]) AS content
    FROM (SELECT doc_id, data, unnest(range(octet_length(data) - 399)) AS start FROM texts)
), stops AS (
    SELECT doc_id, start, true AS repeated FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
    UNION ALL
    SELECT doc_id, octet_length(data), false FROM texts
), gaps AS (
    SELECT *, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS covered_to FROM stops
), remains AS (
    SELECT doc_id, octet_length(data) AS n_bytes,
        count(*) FILTER (repeated AND start > coalesce(covered_to, -1)) AS n_spans,
        unhex(string_agg(hex(data[coalesce(covered_to, 0) + 1 : start]), '' ORDER BY start)) AS kept
    FROM gaps JOIN texts USING (doc_id)
    GROUP BY ALL
), words AS (
    SELECT doc_id, generate_subscripts(bare, 1) AS place, unnest(bare) AS word, unnest(spaced) AS spaced_word
    FROM (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS bare,
            regexp_extract_all(text, '[^\x20\x09-\x0D]+[\x20\x09-\x0D]*') AS spaced
        FROM documents
    )
), runs AS (
    SELECT *, count(*) OVER ahead = 51 AS whole, md5_number(string_agg(word, ' ') OVER ahead) AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)
), counted_runs AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY content) > 1 AS repeated FROM runs
), covered_words AS (
    SELECT * FROM counted_runs QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 50 PRECEDING)
), passages AS (
    SELECT doc_id, sum(strlen(if(goes_on, spaced_word, word)))::BIGINT AS n_passage_bytes
    FROM (SELECT *, lead(place) OVER (PARTITION BY doc_id ORDER BY place) = place + 1 AS goes_on FROM covered_words)
    GROUP BY ALL
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256,
    n_spans > 0 AS has_repeats, coalesce(passages.n_passage_bytes, 0) AS n_passage_bytes,
    passages.n_passage_bytes IS NOT NULL AS has_repeated_passage
FROM remains LEFT JOIN passages USING (doc_id)
