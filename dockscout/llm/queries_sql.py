"""Simple DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_LOWER_ASCII_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0),
passages AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS word
          FROM passages JOIN windows USING (width, passage))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

DOCUMENT_QUALITY = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source AS host, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts),
repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1), range(3) AS steps(step)
    GROUP BY row_no),
judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed, host, len(lines) AS n_lines
    FROM texts LEFT JOIN repeats USING (row_no)),
failures AS (
    SELECT host, unnest(['base', 'duplicate_lines', 'symbols', 'word_length']) AS rule,
           unnest([base_failed, 100 * n_dup_lines > 30 * n_lines, 100 * n_symbols > 10 * n_words,
                   word_chars NOT BETWEEN 3 * n_words AND 10 * n_words]) AS fails
    FROM judged WHERE host IS NOT NULL),
hosts AS (SELECT host, rule, count(*) AS n, count_if(fails) AS failed FROM failures GROUP BY host, rule),
moments AS (
    SELECT rule, avg(failed / n) AS mean, avg(1 / n) AS noise,
           (var_samp(failed / n) / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts GROUP BY rule),
verdicts AS (
    SELECT host, max(rate) AS worst,
           string_agg(rule, ',' ORDER BY rule) FILTER (rate > 0.5 AND (rule = 'base' OR mean <= 0.5)) AS reasons
    FROM (SELECT *, (failed + mean * strength) / (n + strength) AS rate FROM hosts JOIN moments USING (rule))
    GROUP BY host)
SELECT judged.* EXCLUDE (host, n_lines), NOT base_failed AND reasons IS NULL AS kept, host, worst AS host_failure_rate,
       coalesce(reasons, '') AS host_rejected_for
FROM judged LEFT JOIN verdicts USING (host)
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
flagged AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''), if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', ''),
                  if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts),
kinds AS (SELECT *, count(*) AS n FROM flagged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e WHERE list_unique([a.l, b.l, c.l, d.l, e.l]) = 5),
applied AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6) AS goes_at
    FROM kinds, orders, range(1, 6) AS steps(step)),
counted AS (
    SELECT part, filter_order, step::INT AS step, sum(if(goes_at > step, n, 0))::BIGINT AS kept,
           sum(if(goes_at = step, n, 0))::BIGINT AS removed,
           sum(if(goes_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(goes_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(goes_at = step AND toxic, n, 0))::BIGINT AS toxic_lost, letter
    FROM applied GROUP BY part, filter_order, step, letter)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counted
"""

# Omits the formatted text lengths because they depend on the chat template and the tokenizer.
CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS learned
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""
