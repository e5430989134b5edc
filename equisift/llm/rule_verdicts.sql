WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), stop_words AS (
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'the of and to a in is that it for was on with as be by have '
        || 'der die das und den von zu mit sich des auf für ist nicht ein eine '
        || 'le la les de du et un une que qui est pour dans par avec pas '
        || 'el los las del y en una se por con no su para es al', ' ')) AS listed(word)
), word_counts AS (
    SELECT row_no,
           count(*) FILTER (word IN (FROM stop_words)) AS n_stop_words,
           count(*) FILTER (NOT regexp_matches(word, '\p{L}')) AS n_letterless
    FROM placed GROUP BY row_no
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS spelled
    FROM placed
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_covered
    FROM (
        SELECT row_no, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1)
    ) GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_stop_words, n_letterless, len(lines) AS n_lines,
           len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦▪][\s\v]')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipses
    FROM split LEFT JOIN word_counts USING (row_no) LEFT JOIN repeats USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 50 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 10 * n_letterless > 3 * n_words THEN 'letterless' END,
        CASE WHEN 10 * n_repeat_words > 3 * n_words THEN 'repetitive' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_lines' END,
        CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullets' END,
        CASE WHEN 10 * n_ellipses > 3 * n_lines THEN 'ellipses' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
