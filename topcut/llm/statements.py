"""Brute-force DuckDB SQL reference implementations of selected queries, for small tables."""

BENCHMARK_CONTAMINATION = r"""
WITH document_words AS (
    SELECT text, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT DISTINCT text FROM documents)
), item_words AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM benchmark
), document_windows AS (
    SELECT text, start, words[start : start + 12] AS words
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM document_words)
), item_windows AS (
    SELECT item_id, words[start : start + 12] AS words, least(len(words), 13) AS width
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM item_words)
    WHERE start <= greatest(len(words) - 12, 1)
), matches AS (
    -- The substitutions leave one run of four words intact; a short item keeps its first word.
    SELECT DISTINCT text, item_id, start, width
    FROM (
        SELECT *, unnest([words[1:1], words[1:4], words[5:8], words[9:12]]) AS run
        FROM document_windows
    ) d JOIN (
        SELECT *, unnest(if(width < 8, [words[1:1]], [words[1:4], words[5:8], words[9:12]])) AS run
        FROM item_windows
    ) i USING (run)
    WHERE len(d.words) >= width
        AND len([n FOR n IN range(1, width + 1) IF d.words[n] <> i.words[n]])
            <= CASE WHEN width = 13 THEN 2 WHEN width >= 8 THEN 1 ELSE 0 END
), covered AS (
    SELECT text, item_id, word - row_number() OVER (PARTITION BY text, item_id ORDER BY word) AS gap
    FROM (SELECT DISTINCT text, item_id, unnest(range(start, start + width)) AS word FROM matches)
), found AS (
    SELECT text, count(DISTINCT [item_id]) AS n_items, max(n_words) AS longest
    FROM (SELECT text, item_id, count(*) AS n_words FROM covered GROUP BY text, item_id, gap)
    GROUP BY text
)
SELECT doc_id, longest IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
    coalesce(longest, 0)::INTEGER AS longest_overlap
FROM documents LEFT JOIN found USING (text)
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS n, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT n, unnest(list_distinct([
        concat_ws(' ', words[start], words[start + 1], words[start + 2])
        FOR start IN range(1, greatest(len(words) - 1, 2))
    ])) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT n, count(*) AS size FROM shingles GROUP BY n
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.n AS a, y.n AS b, count(*) AS overlap
        FROM shingles x JOIN shingles y USING (shingle) WHERE x.n <> y.n GROUP BY ALL
    ) JOIN sizes x ON x.n = a JOIN sizes y ON y.n = b
    WHERE 100 * overlap >= 90 * (x.size + y.size - overlap)
), reached AS (
    SELECT n, doc_id FROM texts
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = n
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.n = texts.n) AS component_id,
    (SELECT count(*) FROM links WHERE a = texts.n) AS n_links
FROM texts LEFT JOIN sizes USING (n)
"""
