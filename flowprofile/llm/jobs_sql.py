"""Reference implementations of the corpus jobs in DuckDB SQL, following the definitions without regard for scale."""

_WORDS_SQL = r"coalesce(regexp_extract_all({text}, '[^\x20\x09-\x0D]+'), [])"

_TOKENS_CTE = f"""split AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
tokens AS (SELECT doc_id, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM split)"""


def _shingles_sql(table: str, key: str, words_expr: str) -> str:
    """Build a subquery for each row's distinct 5-word shingles. A shorter text forms a single shingle."""
    return f"""(
    SELECT DISTINCT {key}, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i : i + 4], ' '))) AS shingle
    FROM (SELECT {key}, {words_expr} AS words FROM {table}) WHERE len(words) > 0)"""


BACKOFF_SCORES = f"""
WITH {_TOKENS_CTE},
grams AS (
    SELECT *, lag(word) OVER w || ' ' || word AS pair, lag(word, 2) OVER w || ' ' || pair AS triple
    FROM tokens WINDOW w AS (PARTITION BY doc_id ORDER BY i)),
counted AS (
    SELECT doc_id, i, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS c1,
           count(pair) OVER (PARTITION BY pair) - count(pair) OVER (PARTITION BY pair, doc_id) AS c2,
           count(triple) OVER (PARTITION BY triple) - count(triple) OVER (PARTITION BY triple, doc_id) AS c3
    FROM grams),
scored AS (
    SELECT doc_id, c1, least(i - 1, 2) - sign(c2) - sign(c3) AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER w WHEN c2 > 0 THEN c2 / lag(c1) OVER w
                ELSE greatest(c1, 0.5::DOUBLE) / greatest(c0, 1) END AS share
    FROM counted WINDOW w AS (PARTITION BY doc_id ORDER BY i))
SELECT doc_id, count(share) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(log10(share * pow(0.4, backoffs))), 0) AS log_score,
       pow(10, -log_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED {_shingles_sql("documents", "doc_id", _WORDS_SQL.format(text=_ASCII_LOWER_SQL))},
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, component_id = doc_id AS kept
FROM reach GROUP BY doc_id
"""

_NORMALIZED_WORDS_SQL = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

BENCHMARK_CONTAMINATION = f"""
WITH wanted AS {_shingles_sql("benchmark", "item_id", _NORMALIZED_WORDS_SQL)},
held AS {_shingles_sql("documents", "doc_id", _NORMALIZED_WORDS_SQL)},
items AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM wanted),
leaks AS (
    SELECT doc_id, count(*) / n AS share FROM items JOIN held USING (shingle)
    GROUP BY doc_id, item_id, n HAVING 5 * count(*) >= 4 * n)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH {_TOKENS_CTE},
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM tokens WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS occurrences FROM windows),
marked AS (
    SELECT *, max(occurrences) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) > 1 AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
