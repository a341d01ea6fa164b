"""DuckDB reference implementations of selected corpus queries."""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, one, two, three) AS times
    FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS one,
                 unnest(words[2:]) AS two, unnest(words[3:]) AS three FROM docs)),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(3) steps(step) WHERE times > 1 GROUP BY doc_id),
lines AS (
    SELECT doc_id, source, text_hash, line,
           regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, md5(body) AS text_hash, unnest(split(body, chr(10))) AS line
          FROM docs)
    WHERE len(words) > 0),
holders AS (
    SELECT source, normal, text_hash, strlen(body) AS size, min(doc_id) AS first_id,
           count(*) OVER same AS texts, sum(size) OVER same AS total_size
    FROM lines JOIN (SELECT doc_id, body FROM docs) USING (doc_id) GROUP BY 1, 2, 3, 4
    WINDOW same AS (PARTITION BY source, normal) QUALIFY texts > 5),
word_pairs AS (
    SELECT doc_id, list(DISTINCT concat(one, ' ', two)) AS pairs
    FROM (SELECT doc_id, unnest(words) AS one, unnest(words[2:]) AS two FROM docs)
    WHERE doc_id IN (SELECT first_id FROM holders) GROUP BY doc_id),
compared AS (
    SELECT source, normal, text_hash, texts,
           100 * least(size, typical_size) >= 80 * greatest(size, typical_size)
               AND 100 * len(list_intersect(own.pairs, other.pairs))
                   >= 80 * list_unique(own.pairs || other.pairs) AS is_near
    FROM (SELECT *, first(first_id) OVER near AS typical_id, first(size) OVER near AS typical_size
          FROM holders WINDOW near AS (
              PARTITION BY source, normal ORDER BY abs(size * texts - total_size), first_id))
    JOIN word_pairs own ON own.doc_id = first_id
    JOIN word_pairs other ON other.doc_id = typical_id),
boilerplate AS (
    SELECT *, count_if(is_near) OVER (PARTITION BY source, normal) AS copies FROM compared
    QUALIFY NOT (is_near AND (texts - copies + 1 <= 5 OR 100 * copies >= 80 * texts))),
judged AS (
    SELECT doc_id, line, len(words) AS line_words, b.normal IS NOT NULL AS removed
    FROM lines LEFT JOIN boilerplate b ON b.source IS NOT DISTINCT FROM lines.source
        AND b.normal = lines.normal AND b.text_hash = lines.text_hash),
by_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count_if(removed) AS removed_lines, sum(line_words) FILTER (removed) AS removed_words
    FROM judged GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(removed_words, 0) <= 50 * n_words AS kept,
       coalesce(removed_lines, 0)::BIGINT AS n_removed_lines,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_document USING (doc_id)"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark WHERE n > 0),
item_windows AS (
    SELECT item_id, n, words[start:start + n - 1] AS gram
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS start FROM items)),
document_windows AS (
    SELECT doc_id, start, n, list(word) OVER (
        PARTITION BY doc_id, n ORDER BY start ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS gram
    FROM (SELECT doc_id, n, unnest(words) AS word, unnest(range(len(words))) AS start
          FROM docs, (SELECT DISTINCT n FROM items))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list(DISTINCT item_id::VARCHAR) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word
          FROM document_windows JOIN item_windows USING (n, gram))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

REMOVED_WINDOWS = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS times FROM windows),
covered AS (
    SELECT *, max(times) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted),
kept AS (
    SELECT doc_id, count_if(removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS body
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
       sha256(coalesce(body, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""
