"""Reference implementations of selected queries in plain DuckDB SQL, not designed to scale."""

# Assumes pages have no canonical links or redirects.
URL_VERDICTS = r"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id, row_number() OVER () AS number,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
    if(rule IS NULL, 'default', 'rule') AS reason
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(domain || prefix) DESC) = 1
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, lower(coalesce(source, '')) AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, n, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY n)
), repeats AS (
    SELECT doc_id, count(DISTINCT n + step) AS covered
    FROM (FROM windows QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
        unnest([0, 1, 2]) AS steps(step)
    GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, host
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS size, count_if(base_failed) AS failures
    FROM signals WHERE host != '' GROUP BY host
), moments AS (
    SELECT *, round(avg(failures / size) OVER (), 10) AS mean,
        round(var_pop(failures / size) OVER (), 10) AS spread,
        round(avg(1 / size) OVER (), 10) AS noise
    FROM hosts
), shrunk AS (
    SELECT host, mean,
        (spread / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS correlation,
        if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength,
        (failures + mean * strength) / (size + strength) AS rate
    FROM moments
)
SELECT signals.* EXCLUDE (host),
    NOT (base_failed OR coalesce(1 - rate < (1 - mean) / 2, false)) AS kept,
    rate AS host_failure_rate
FROM signals LEFT JOIN shrunk USING (host)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true, item_id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents) AS both_tables(is_item, id, text)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY start
        ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, number, len(words) AS n_words, unnest(words) AS word,
              generate_subscripts(words, 1) AS start FROM texts)
), windows AS (
    SELECT is_item, id, size, start, array_to_string(run[:size], ' ') AS passage
    FROM runs JOIN sizes ON size <= len(run) AND (NOT is_item OR size = least(n_words, 10))
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS n
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT n) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

WARC_ROUND_TRIP = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) % 32]
        FOR n IN range(32)], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY n) FILTER (keeper IS NULL OR doc_id = keeper), ''
    )) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), listed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM texts
), windows AS (
    SELECT doc_id, n, string_agg(word, ' ') OVER ahead AS passage FROM listed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, n) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY n) AS text
    FROM listed ANTI JOIN (SELECT doc_id, unnest(range(n, n + 20)) AS n FROM repeats)
        USING (doc_id, n)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
