-- What the job quality_verdicts returns, stated for DuckDB, to check it on small data.
WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS run
    FROM placed_words
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS _(step)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, lang, source, len(words) AS n_words, len(lines) AS n_lines,
           regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS ink,
           length(ink) AS word_chars,
           len(regexp_extract_all(ink, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([1 FOR place IN range(1, n_words) IF words[place] = words[place + 1]]) AS n_echoes,
           coalesce(repeated_words, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split
    LEFT JOIN repeated USING (doc_id)
), signals AS (
    -- Each document's signals, once for the corpus, its language, and its language and source.
    SELECT doc_id, depth, [lang, source][1:depth] AS scope, signal.*,
           ceil(ln(greatest(value, 1e-6)) / ln(1.01::DOUBLE / 0.99)) AS bucket
    FROM counted, range(3) AS _(depth), LATERAL (VALUES
        (1, 'word_length', 0.6, word_chars / n_words),
        (2, 'symbols_per_word', 0.03, n_symbols / n_words),
        (3, 'non_letter_share', 0.06, len(regexp_extract_all(ink, '\PL')) / word_chars),
        (4, 'capital_share', 0.06, len(regexp_extract_all(ink, '\p{Lu}')) / word_chars),
        (5, 'echo_share', 0.06, n_echoes / n_words),
        (6, 'dup_line_share', 0.15, n_dup_lines / n_lines)
    ) AS signal(turn, name, least_spread, value)
    WHERE NOT base_failed
), fenced AS (
    SELECT *,
           0.99 * pow(1.01::DOUBLE / 0.99, quantile_disc(bucket, 0.25) OVER peers) AS lower,
           0.99 * pow(1.01::DOUBLE / 0.99, quantile_disc(bucket, 0.75) OVER peers) AS upper,
           3 * greatest(upper - lower, least_spread) AS margin
    FROM signals
    WINDOW peers AS (PARTITION BY scope, name)
    QUALIFY count(*) OVER peers >= 50 OR depth = 0
), breaches AS (
    SELECT doc_id, arg_min(name, turn) AS breach
    FROM (FROM fenced QUALIFY depth = max(depth) OVER (PARTITION BY doc_id))
    WHERE value > upper + margin OR name = 'word_length' AND value < lower - margin
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND breach IS NULL AS kept,
       CASE WHEN base_failed THEN 'base' ELSE breach END AS reason
FROM counted
LEFT JOIN breaches USING (doc_id)
