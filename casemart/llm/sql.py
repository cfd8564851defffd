"""DuckDB reference implementations of the corpus queries, for checking results on small tables."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{_UPPER}', '{_LOWER}')"
_BETWEEN_BLANKS = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC}) w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC}) w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 13) AS n,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(len(w) - 11, 2))]) run
    FROM items WHERE len(w) > 0),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS place,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM runs JOIN windows USING (n, run)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words, list_sort(list(DISTINCT item)) AS ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(words, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * words >= len(w), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), '{_UPPER}', '{_LOWER}')
               AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_BETWEEN_BLANKS}) AS w FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 11)) AS place,
           unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS run
    FROM docs),
repeats AS (SELECT doc_id, place FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
words AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
       sha256({_TEXT}) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_BETWEEN_BLANKS}) AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) run
    FROM docs WHERE len(w) > 0),
sets AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (run)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

PERIODIC_RUNS = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_BETWEEN_BLANKS}) AS w FROM documents),
words AS MATERIALIZED (SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS word FROM docs),
matches AS (
    SELECT doc_id, a.place, b.place - a.place AS period,
           a.place - row_number() OVER (PARTITION BY doc_id, period ORDER BY a.place) AS stretch
    FROM words a JOIN words b USING (doc_id, word) WHERE a.place < b.place),
stretches AS (
    SELECT doc_id, period, min(place) AS start, count(*) + period AS length
    FROM matches GROUP BY doc_id, period, stretch HAVING length >= greatest(6, 4 * period)),
runs AS MATERIALIZED (
    SELECT doc_id, start, length, min(period) AS period FROM stretches GROUP BY ALL),
found AS (
    SELECT doc_id, count(*) AS n, first(runs ORDER BY length DESC, start, period) AS longest,
           string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
               AS lines
    FROM runs GROUP BY doc_id),
dropped AS (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, coalesce(found.n, 0) AS n_runs, longest.start, longest.length, longest.period,
       1000 * longest.length // longest.period AS exponent_milli,
       sha256(coalesce(lines, '')) AS runs_sha256, sha256({_TEXT}) AS collapsed_sha256,
       len(w) AS n_words, len(w) - coalesce(kept.n, 0) AS n_dropped
FROM docs LEFT JOIN found USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

LETTER_RUNS = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWER_TEXT}, '[a-zÀ-ÿ]+')) AS word
FROM documents
"""

# Find spelling variants among the words in an `occurrences` table.
VARIANTS_OF_OCCURRENCES = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE len(word) >= 7 GROUP BY word HAVING n >= 2),
gaps AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, len(word) + 1)) AS place FROM words)),
edits AS MATERIALIZED (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word < b.word
    UNION
    SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)),
near AS (
    SELECT pairs.word, count(*) AS n_near, max(n) AS best_n,
           first(other ORDER BY n DESC, other) AS best
    FROM (FROM edits UNION ALL SELECT other, word FROM edits) pairs
    JOIN words ON words.word = pairs.other GROUP BY pairs.word),
forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 10 * n, best, NULL) AS form,
           if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON roots.word = forms.form)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

SPELLING_VARIANTS = (
    f"WITH occurrences AS ({LETTER_RUNS}) FROM ({VARIANTS_OF_OCCURRENCES})"
)
