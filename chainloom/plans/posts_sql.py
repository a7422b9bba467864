"""Reference SQL (DuckDB) stating the results of the jobs in ``posts``, and of ``undo_load_batches``.

Each constant reads the input tables as views named after them and returns the
job's columns.
"""

from __future__ import annotations

from chainloom.plans.grammar_sql import STORED_GRAMS_CTE, keyed_records_cte, occurrences_cte
from chainloom.plans.loads_sql import LOAD_POSTS_FULL

_RECS = keyed_records_cte("recs")


def _current(source: str) -> str:
    """CTEs ``runs(post_seq, s)`` and ``padded_runs(post_seq, s)`` of current texts in ``source(post_seq, rnk, ttext)``."""
    return f"""stops AS (SELECT post_seq, coalesce(min(rnk) FILTER (ttext = '<END>'), max(rnk) + 1) AS stop FROM {source} GROUP BY post_seq),
cur AS (SELECT p.post_seq, p.rnk, p.ttext FROM {source} p JOIN stops USING (post_seq) WHERE p.rnk < stop AND p.ttext IS NOT NULL),
runs AS (SELECT post_seq, min(rnk) AS low, list(ttext ORDER BY rnk) AS s
         FROM (SELECT *, rnk - row_number() OVER (PARTITION BY post_seq ORDER BY rnk) AS part FROM cur) GROUP BY post_seq, part),
ended AS (SELECT * FROM cur UNION ALL SELECT post_seq, 0, '<END>' FROM stops UNION ALL SELECT post_seq, stop, '<END>' FROM stops),
padded_runs AS (SELECT post_seq, list(ttext ORDER BY rnk) AS s
         FROM (SELECT *, rnk - row_number() OVER (PARTITION BY post_seq ORDER BY rnk) AS part FROM ended) GROUP BY post_seq, part)"""


# Posts and positions as a load of the feed leaves them; posts without an id count.
_AFTER = f"""{_RECS},
dated AS (SELECT post_id, min(ord) AS first_ord, arg_max(post_date, ord) AS post_date FROM recs_s WHERE key_ok GROUP BY post_id),
posts_after AS (SELECT p.seq, coalesce(d.post_date, p.post_date) AS post_date, p.post_id
                FROM post_registry p LEFT JOIN dated d ON d.post_id = p.post_id
                UNION ALL
                SELECT (SELECT max(seq) FROM post_registry) + row_number() OVER (ORDER BY first_ord), post_date, post_id
                FROM dated WHERE post_id NOT IN (SELECT post_id FROM post_registry WHERE post_id IS NOT NULL)),
written AS (SELECT post_id, ord, generate_subscripts(list_append(tokens, '<END>'), 1) AS rnk,
                   unnest(list_append(tokens, '<END>')) AS ttext FROM recs_s WHERE key_ok),
filled AS (SELECT p.seq AS post_seq, rnk, arg_max(ttext, ord) AS ttext FROM written w JOIN posts_after p ON p.post_id = w.post_id GROUP BY ALL),
kept AS (SELECT DISTINCT ON (post_seq, rnk) post_seq, rnk, l.ttext FROM post_positions LEFT JOIN lex_entries l ON l.seq = tok_id),
after AS (SELECT post_seq, rnk, ttext FROM filled UNION ALL
          SELECT * FROM kept k WHERE NOT EXISTS (SELECT 1 FROM filled f WHERE f.post_seq = k.post_seq AND f.rnk = k.rnk))"""

PUBLISH_TOKEN_INDEX = f"""WITH {_AFTER}
SELECT ttext, count(*)::BIGINT AS positions, count(DISTINCT post_seq)::BIGINT AS posts, min(rnk)::INTEGER AS first_rnk
FROM after WHERE ttext IS NOT NULL GROUP BY ttext"""

RETRAIN_CURRENT_POSTS = f"""WITH {_AFTER},
{_current("after")},
{occurrences_cte("focc", "padded_runs")},
counts AS (SELECT gram, count(*) AS cnt FROM focc GROUP BY gram)
SELECT 1::INTEGER AS dir, gram, cnt::BIGINT AS cnt FROM counts
UNION ALL SELECT -1, list_reverse(gram), cnt FROM counts"""

NGRAM_USAGE_BY_MONTH = f"""WITH {_AFTER},
{_current("after")},
{occurrences_cte("occ", "runs", extra="post_seq")},
used AS (SELECT date_trunc('month', p.post_date)::DATE AS month, gram, count(*) AS occurrences, count(DISTINCT post_seq) AS posts
         FROM occ JOIN posts_after p ON p.seq = post_seq WHERE p.post_date IS NOT NULL GROUP BY ALL)
SELECT month, gram, occurrences::BIGINT AS occurrences, posts::BIGINT AS posts,
       (occurrences / sum(occurrences) OVER (PARTITION BY month, len(gram)))::DOUBLE AS share FROM used"""

FORGET_POSTS = f"""WITH {_RECS},
gone AS (SELECT post_id FROM recs_s WHERE post_id IS NOT NULL GROUP BY post_id ORDER BY count(*) DESC, post_id LIMIT 1),
own AS (SELECT DISTINCT ON (post_seq, rnk) post_seq, rnk, l.ttext FROM post_positions LEFT JOIN lex_entries l ON l.seq = tok_id
        WHERE post_seq IN (SELECT seq FROM post_registry WHERE post_id IN (FROM gone))),
{_current("own")},
trained AS (SELECT s FROM recs_s WHERE post_id IN (FROM gone) UNION ALL SELECT s FROM padded_runs),
{occurrences_cte("focc", "trained")},
less AS (SELECT gram, count(*) AS n FROM focc GROUP BY gram),
both_less AS (SELECT 1 AS dir, gram, n FROM less UNION ALL SELECT -1, list_reverse(gram), n FROM less)
SELECT m.dir, m.gram, (m.cnt - coalesce(b.n, 0))::BIGINT AS cnt
FROM ({LOAD_POSTS_FULL}) m LEFT JOIN both_less b ON b.dir = m.dir AND b.gram = m.gram WHERE m.cnt > coalesce(b.n, 0)"""

PHRASE_SEARCH_PARAMS = f"""WITH own AS (SELECT DISTINCT ON (post_seq, rnk) post_seq, rnk, l.ttext
                                          FROM post_positions LEFT JOIN lex_entries l ON l.seq = tok_id),
{_current("own")},
places AS (SELECT post_seq, low + i - 1 AS start, n, s[i : i + n - 1] AS phrase
           FROM (SELECT *, unnest(generate_series(1, len(s) - n + 1)) AS i
                 FROM (SELECT post_seq, low, s, unnest([2, 3]) AS n FROM runs) WHERE len(s) >= n)),
commonest AS (SELECT DISTINCT ON (n) n, phrase FROM (SELECT n, phrase, count(*) AS c FROM places GROUP BY ALL) ORDER BY n, c DESC, phrase)
SELECT places.phrase, post_seq, post_id, start::INTEGER AS start
FROM places JOIN commonest USING (n, phrase) JOIN post_registry ON seq = post_seq"""

UNDO_LOAD_BATCHES = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{_RECS},
others AS (SELECT s FROM recs_s WHERE batch_no < (SELECT max(batch_no) FROM post_feed)),
{occurrences_cte("focc", "others")},
counts AS (SELECT gram, count(*) AS n FROM focc GROUP BY gram),
every AS (SELECT 1 AS dir, gram, n FROM counts UNION ALL SELECT -1, list_reverse(gram), n FROM counts
          UNION ALL SELECT dir, gram, myval FROM sg)
SELECT dir::INTEGER AS dir, gram, sum(n)::BIGINT AS cnt FROM every GROUP BY dir, gram"""
