"""Reference SQL (DuckDB) stating the results of the load jobs in ``loads``.

A load's n-gram rows are the stored grams plus the new occurrences of the
directions its mode trains. Each constant reads the input tables as views
named after them and returns the job's columns.
"""

from __future__ import annotations

from chainloom.plans.grammar_sql import (
    STORED_GRAMS_CTE,
    compat_tokens,
    keyed_records_cte,
    lossless_tokens,
    occurrences_cte,
    padded,
)


def _occurrences(source: str) -> str:
    """CTEs ``occ(ord, dir, n, gram)`` over padded sequences ``s`` of ``source``."""
    return (
        occurrences_cte("focc", source, extra="ord")
        + ",\n"
        + occurrences_cte("rocc", f"(SELECT ord, list_reverse(s) AS s FROM {source})", extra="ord")
        + ",\nocc AS (SELECT ord, 1 AS dir, n, gram FROM focc UNION ALL SELECT ord, -1, n, gram FROM rocc)"
    )


def _grams_after(source_ctes: str, source: str, where: str = "TRUE") -> str:
    """``dir, gram, cnt``: stored grams plus the occurrences in ``source`` that pass ``where``."""
    return f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{source_ctes},
{_occurrences(source)},
delta AS (SELECT dir, gram, count(*) AS add FROM occ WHERE {where} GROUP BY dir, gram)
SELECT coalesce(s.dir, d.dir)::INTEGER AS dir, coalesce(s.gram, d.gram) AS gram,
       (coalesce(s.myval, 0) + coalesce(d.add, 0))::BIGINT AS cnt
FROM sg s FULL OUTER JOIN delta d ON s.dir = d.dir AND s.gram = d.gram"""


_PLAIN = f"plain AS (SELECT ord, {padded(lossless_tokens('line'))} AS s FROM text_lines)"
_PLAIN_COMPAT = f"plain AS (SELECT ord, {padded(compat_tokens('line'))} AS s FROM text_lines)"
_LEGACY = f"""legacy AS (SELECT ord, array_to_string(list_transform(generate_series(0, octet_length(raw) - 1),
  lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS text FROM legacy_bytes),
plain AS (SELECT ord, {padded(lossless_tokens('text'))} AS s FROM legacy)"""
_KEYED = keyed_records_cte("recs")

LOAD_PLAIN_CORPUS = _grams_after(_PLAIN, "plain")
LOAD_PLAIN_CORPUS_COMPAT = _grams_after(_PLAIN_COMPAT, "plain")
LOAD_LEGACY_CORPUS = _grams_after(_LEGACY, "plain")

# Modes 3 and 7 train both directions from every record.
LOAD_POSTS_FULL = _grams_after(_KEYED, "recs_s")
LOAD_POSTS_BOTH_CHAINS = LOAD_POSTS_FULL
RESUME_LOAD = LOAD_POSTS_FULL
STREAM_POSTS_INGEST = LOAD_POSTS_FULL
STREAM_PLAIN_INGEST = LOAD_PLAIN_CORPUS

# Modes 1 and 5 train the forward direction from every record.
LOAD_POSTS_FORWARD = _grams_after(_KEYED, "recs_s", "dir = 1")
LOAD_POSTS_WITH_FORWARD = LOAD_POSTS_FORWARD
# Mode 6 trains the reverse direction from records whose keys cast.
LOAD_POSTS_WITH_REVERSE = _grams_after(
    _KEYED, "recs_s", "dir = -1 AND ord IN (SELECT ord FROM recs_s WHERE key_ok)"
)

# Mode 2: reverse occurrences whose every token is already known.
LOAD_POSTS_REVERSE_CLOSED = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{_KEYED},
{_occurrences("recs_s")},
rev AS (SELECT row_number() OVER () AS oid, gram FROM occ WHERE dir = -1),
unknown AS (SELECT DISTINCT oid FROM (SELECT oid, unnest(gram) AS g FROM rev)
            WHERE g NOT IN (SELECT ttext FROM lex_entries)),
delta AS (SELECT -1 AS dir, gram, count(*) AS add FROM rev WHERE oid NOT IN (SELECT oid FROM unknown) GROUP BY gram)
SELECT coalesce(s.dir, d.dir)::INTEGER AS dir, coalesce(s.gram, d.gram) AS gram,
       (coalesce(s.myval, 0) + coalesce(d.add, 0))::BIGINT AS cnt
FROM sg s FULL OUTER JOIN delta d ON s.dir = d.dir AND s.gram = d.gram"""

# Mode 4: posts and positions. Per rank, the latest valid line reaching it wins;
# other ranks keep their stored token.
LOAD_POSTS_INDEX = f"""WITH {_KEYED},
valid AS (SELECT ord, post_id, post_date, list_append(tokens, '<END>') AS t FROM recs_s WHERE key_ok),
dates AS (SELECT post_id, arg_max(post_date, ord) AS post_date FROM valid GROUP BY post_id),
filled AS (SELECT post_id, rnk, arg_max(ttext, ord) AS ttext FROM
             (SELECT post_id, ord, generate_subscripts(t, 1) AS rnk, unnest(t) AS ttext FROM valid)
           GROUP BY post_id, rnk),
stored_pos AS (SELECT p.post_id, pp.rnk, l.ttext
               FROM (SELECT DISTINCT ON (post_seq, rnk) post_seq, rnk, tok_id FROM post_positions) pp
               JOIN post_registry p ON p.seq = pp.post_seq LEFT JOIN lex_entries l ON l.seq = pp.tok_id
               WHERE p.post_id IS NOT NULL),
pos AS (SELECT post_id, rnk, ttext FROM filled
        UNION ALL
        SELECT post_id, rnk, ttext FROM stored_pos s
        WHERE NOT EXISTS (SELECT 1 FROM filled f WHERE f.post_id = s.post_id AND f.rnk = s.rnk)),
post_dates AS (SELECT coalesce(d.post_id, p.post_id) AS post_id, coalesce(d.post_date, p.post_date) AS post_date
               FROM (SELECT post_id, post_date FROM post_registry WHERE post_id IS NOT NULL) p
               FULL OUTER JOIN dates d ON d.post_id = p.post_id)
SELECT pos.post_id, post_dates.post_date, pos.rnk::INTEGER AS rnk, pos.ttext
FROM pos JOIN post_dates ON post_dates.post_id = pos.post_id"""

STREAM_POSTS_INDEX = LOAD_POSTS_INDEX

# Token counters recomputed from the n-gram rows of a mode 3 load.
LOAD_IN_BATCHES = f"""WITH rows AS ({LOAD_POSTS_FULL}),
ends AS (SELECT gram[-1] AS ttext, sum(cnt) AS rcnt, count(*) AS ncnt FROM rows GROUP BY gram[-1]),
texts AS (SELECT ttext FROM lex_entries UNION SELECT ttext FROM ends)
SELECT texts.ttext, coalesce(ends.rcnt, 0)::BIGINT AS rcnt, coalesce(ends.ncnt, 0)::BIGINT AS ncnt
FROM texts LEFT JOIN ends ON ends.ttext = texts.ttext"""
STREAM_TOKEN_COUNTERS = LOAD_IN_BATCHES

MODEL_VERSION_DIFF = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{_KEYED},
{_occurrences("recs_s")},
delta AS (SELECT dir, gram, count(*) AS add FROM occ GROUP BY dir, gram)
SELECT d.dir::INTEGER AS dir, d.gram, coalesce(s.myval, 0)::BIGINT AS old_cnt,
       (coalesce(s.myval, 0) + d.add)::BIGINT AS new_cnt
FROM delta d LEFT JOIN sg s ON s.dir = d.dir AND s.gram = d.gram"""

# Each gram's probability from the counts of all its shorter forms, whether stored or not.
EXPORT_LANGUAGE_MODEL = f"""WITH c AS (SELECT gram, cnt FROM ({LOAD_PLAIN_CORPUS}) WHERE dir = 1 AND cnt > 0),
ctx AS (SELECT gram[:-2] AS h, sum(cnt)::DOUBLE AS total, count(*) AS kinds FROM c WHERE len(gram) > 1 GROUP BY 1),
u AS (SELECT gram[2:] AS gram, sum(cnt)::DOUBLE AS u FROM c WHERE len(gram) = 2 GROUP BY 1),
p1 AS (SELECT c.gram, coalesce(u.u, 0) / (SELECT sum(u) FROM u) AS p FROM c LEFT JOIN u ON u.gram = c.gram[-1:]),
p2 AS (SELECT p1.gram, CASE WHEN len(p1.gram) < 2 OR total IS NULL THEN p ELSE (coalesce(c.cnt, 0) + kinds * p) / (total + kinds) END AS p
       FROM p1 LEFT JOIN c ON c.gram = p1.gram[-2:] LEFT JOIN ctx ON ctx.h = p1.gram[-2:-2]),
p3 AS (SELECT p2.gram, CASE WHEN len(p2.gram) < 3 OR total IS NULL THEN p ELSE (coalesce(c.cnt, 0) + kinds * p) / (total + kinds) END AS p
       FROM p2 LEFT JOIN c ON c.gram = p2.gram[-3:] LEFT JOIN ctx ON ctx.h = p2.gram[-3:-2]),
p4 AS (SELECT p3.gram, CASE WHEN len(p3.gram) < 4 OR total IS NULL THEN p ELSE (coalesce(c.cnt, 0) + kinds * p) / (total + kinds) END AS p
       FROM p3 LEFT JOIN c ON c.gram = p3.gram[-4:] LEFT JOIN ctx ON ctx.h = p3.gram[-4:-2])
SELECT p4.gram, p AS prob, kinds / (total + kinds) AS backoff FROM p4 LEFT JOIN ctx ON ctx.h = p4.gram"""
