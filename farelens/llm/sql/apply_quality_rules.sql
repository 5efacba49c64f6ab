WITH split AS (
    SELECT doc_id, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), followed AS (
    SELECT doc_id, place, word = lag(word) OVER in_text AS is_stutter,
        word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text
            || ' ' || lead(word, 3) OVER in_text || ' ' || lead(word, 4) OVER in_text AS passage
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM followed WHERE passage IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
        range(5) AS steps(step)
    GROUP BY doc_id
), stutters AS (
    SELECT doc_id, count(*) AS doubled FROM followed WHERE is_stutter GROUP BY doc_id
), counted AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        coalesce(doubled, 0) AS n_stutters,
        len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(text, '[A-Za-z]|[^\x00-\x7F]')) AS n_letters
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN stutters USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND n_dup_lines <= greatest(2, 0.3 * n_lines)
        AND 3 * n_stutters <= n_words
        AND 4 * n_symbols <= n_words
        AND 2 * n_capitals <= word_chars
        AND 2 * n_letters >= word_chars
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM counted
