WITH
words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents
),
placed AS (
    SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place,
        unnest([array_to_string(list[i + 1 : i + 35], ' ') FOR i IN range(len(list) - 34)]) AS passage
    FROM words
),
counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM placed
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
