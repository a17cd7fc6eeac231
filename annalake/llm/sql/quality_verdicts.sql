WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER ahead || ' ' || lead(word, 2) OVER ahead AS three_words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, place FROM windows
    WHERE three_words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three_words) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeats)
    GROUP BY row_no
),
measures AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= n_lines
        AND 5 * n_symbols <= n_words
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 5 * n_capitals <= 2 * word_chars
        AND 5 * n_non_letters <= 2 * word_chars AS kept
FROM measures
