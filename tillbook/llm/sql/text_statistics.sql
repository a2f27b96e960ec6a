WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY ALL
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
