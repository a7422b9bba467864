"""Reference SQL (DuckDB) stating the results of the keyed-feed jobs in ``feed``.

Each constant reads the input tables as views named after them and returns the
job's columns. Tests compare the job's rows with these.
"""

from __future__ import annotations

from chainloom.plans.grammar_sql import (
    STORED_GRAMS_CTE,
    cast_date,
    cast_id,
    keyed_fields_cte,
    keyed_records_cte,
    occurrences_cte,
)

_RECS = keyed_records_cte("recs")

# Forward and reverse occurrences of every keyed record, with the record's ord.
_OCCURRENCES = f"""{_RECS},
{occurrences_cte("focc", "recs_s", extra="ord, batch_no")},
{occurrences_cte("rocc", "(SELECT ord, batch_no, list_reverse(s) AS s FROM recs_s)", extra="ord, batch_no")},
occ AS (SELECT ord, batch_no, 1 AS dir, pos, n, gram FROM focc
        UNION ALL SELECT ord, batch_no, -1, pos, n, gram FROM rocc)"""

SPLIT_POST_FIELDS = f"""WITH {keyed_fields_cte()}
SELECT ord, id_field, date_field, text, n_fields FROM fields"""

DECODE_LATIN1 = """SELECT ord, array_to_string(list_transform(generate_series(0, octet_length(raw) - 1),
  lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS text FROM legacy_bytes"""

SKIP_LINES = """SELECT ord, line FROM (SELECT ord, line, row_number() OVER (ORDER BY ord) - 1 AS r FROM post_feed)
WHERE r >= 1000"""

VALIDATE_RECORDS_STOP = f"""WITH {keyed_fields_cte()},
stop AS (SELECT min(ord) AS m FROM fields WHERE n_fields < 3)
SELECT ord, CASE WHEN stop.m IS NULL OR ord < stop.m THEN 'loaded' WHEN ord = stop.m THEN 'rejected'
                 ELSE 'unread' END AS status
FROM fields, stop"""

VALIDATE_RECORDS_SKIP = f"""WITH {keyed_fields_cte()}
SELECT ord, n_fields, n_fields >= 3 AS ok, CASE WHEN n_fields < 3 THEN 'too_few_fields' END AS reason FROM fields"""

CAST_POST_KEYS = f"""WITH {_RECS}
SELECT ord, post_id, post_date, post_id IS NOT NULL AND post_date IS NOT NULL AS key_ok FROM recs"""

INGEST_STATS = f"""WITH {keyed_fields_cte()},
ranked AS (SELECT *, row_number() OVER (ORDER BY ord) - 1 AS r FROM fields),
stop AS (SELECT min(ord) AS m FROM ranked WHERE r >= 0 AND n_fields < 3),
c AS (SELECT count(*) FILTER (WHERE r < 0) AS skipped,
             count(*) FILTER (WHERE r >= 0 AND (stop.m IS NULL OR ord < stop.m)) AS loaded
      FROM ranked, stop)
SELECT (skipped + loaded)::BIGINT AS total, skipped::BIGINT AS skipped, loaded::BIGINT AS loaded FROM c"""

QUARANTINE_REPORT = f"""WITH {keyed_fields_cte()},
r AS (SELECT batch_no, ord,
        CASE WHEN n_fields < 3 THEN 'too_few_fields'
             WHEN {cast_id("id_field")} IS NULL THEN 'bad_id'
             WHEN {cast_date("date_field")} IS NULL THEN 'bad_date'
             ELSE 'ok' END AS reason
      FROM fields)
SELECT batch_no::INTEGER AS batch_no, reason, count(*)::BIGINT AS lines, min(ord) AS first_ord
FROM r GROUP BY batch_no, reason"""

RESENT_LINES = """SELECT ord, first_ord FROM (SELECT ord, min(ord) OVER (PARTITION BY line) AS first_ord FROM post_feed)
WHERE ord > first_ord"""

POST_REVISION_HISTORY = f"""WITH {_RECS}
SELECT post_id, count(*)::BIGINT AS revisions, min(ord) AS first_ord, max(ord) AS last_ord,
       arg_max(post_date, ord) AS last_date, arg_max(len(tokens), ord)::INTEGER AS last_len
FROM recs_s WHERE key_ok GROUP BY post_id"""

DATE_REGRESSIONS = f"""WITH {_RECS},
v AS (SELECT ord, post_id, post_date,
        max(post_date) OVER (PARTITION BY post_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM recs_s WHERE key_ok),
w AS (SELECT v.ord, v.post_id, v.post_date,
        CASE WHEN v.earlier IS NULL THEN r.post_date WHEN r.post_date IS NULL THEN v.earlier
             ELSE greatest(v.earlier, r.post_date) END AS prev_max
      FROM v LEFT JOIN (SELECT post_id, max(post_date) AS post_date FROM post_registry
                        WHERE post_id IS NOT NULL GROUP BY post_id) r ON r.post_id = v.post_id)
SELECT ord, post_id, post_date, prev_max FROM w WHERE post_date < prev_max"""

RECORD_LENGTH_STATS = f"""WITH {_RECS}
SELECT batch_no::INTEGER AS batch_no, count(*)::BIGINT AS records, sum(len(tokens))::BIGINT AS tokens,
       max(len(tokens))::BIGINT AS max_tokens, count(*) FILTER (WHERE len(tokens) = 0)::BIGINT AS empty_records,
       sum(len(list_filter(tokens, lambda t: length(t) > 255)))::BIGINT AS over_cap
FROM recs GROUP BY batch_no"""

RANK_POST_TOKENS = f"""WITH {_RECS},
r AS (SELECT ord, post_id, list_append(tokens, '<END>') AS t FROM recs_s WHERE key_ok)
SELECT ord, post_id, (generate_subscripts(t, 1))::INTEGER AS rnk, unnest(t) AS ttext FROM r"""

ENCODE_TOKENS = f"""WITH {_RECS},
t AS (SELECT ord, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS ttext FROM recs)
SELECT t.ord, t.pos::INTEGER AS pos, t.ttext, l.seq AS tok_id FROM t JOIN lex_entries l ON l.ttext = t.ttext"""

CLOSED_VOCAB_NGRAMS = f"""WITH {_OCCURRENCES},
rev AS (SELECT row_number() OVER () AS oid, n, gram FROM occ WHERE dir = -1),
unknown AS (SELECT DISTINCT oid FROM (SELECT oid, unnest(gram) AS g FROM rev)
            WHERE g NOT IN (SELECT ttext FROM lex_entries))
SELECT n::INTEGER AS n, gram, count(*)::BIGINT AS cnt FROM rev WHERE oid NOT IN (SELECT oid FROM unknown)
GROUP BY n, gram"""

ASSIGN_TOKEN_IDS = f"""WITH {_RECS},
t AS (SELECT ord, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS ttext FROM recs),
first AS (SELECT ttext, min((ord, pos)) AS f FROM t WHERE ttext NOT IN (SELECT ttext FROM lex_entries) GROUP BY ttext)
SELECT ttext, seq FROM lex_entries
UNION ALL
SELECT ttext, (SELECT max(seq) FROM lex_entries) + row_number() OVER (ORDER BY f) FROM first"""

UPSERT_VOCABULARY = f"""WITH {_RECS},
t AS (SELECT DISTINCT unnest(tokens) AS ttext FROM recs_s WHERE key_ok)
SELECT ttext, rcnt, ncnt FROM lex_entries
UNION ALL
SELECT ttext, 0::BIGINT, 0::BIGINT FROM t WHERE ttext NOT IN (SELECT ttext FROM lex_entries)"""

UPSERT_POSTS = f"""WITH {_RECS},
v AS (SELECT post_id, arg_max(post_date, ord) AS post_date, min(ord) AS first_ord
      FROM recs_s WHERE key_ok GROUP BY post_id),
stored AS (SELECT post_id, seq, post_date FROM post_registry WHERE post_id IS NOT NULL),
fresh AS (SELECT v.post_id, v.post_date, v.first_ord FROM v WHERE v.post_id NOT IN (SELECT post_id FROM stored))
SELECT s.post_id, s.seq, coalesce(v.post_date, s.post_date) AS post_date
FROM stored s LEFT JOIN v ON v.post_id = s.post_id
UNION ALL
SELECT post_id, (SELECT max(seq) FROM post_registry) + row_number() OVER (ORDER BY first_ord), post_date FROM fresh"""

UPSERT_POST_TOKENS = f"""WITH {_RECS},
v AS (SELECT post_id, min(ord) AS first_ord FROM recs_s WHERE key_ok GROUP BY post_id),
stored AS (SELECT post_id, seq FROM post_registry WHERE post_id IS NOT NULL),
seqs AS (SELECT post_id, seq FROM stored
         UNION ALL
         SELECT post_id, (SELECT max(seq) FROM post_registry) + row_number() OVER (ORDER BY first_ord)
         FROM v WHERE post_id NOT IN (SELECT post_id FROM stored)),
t AS (SELECT ord, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS ttext FROM recs_s),
first AS (SELECT ttext, min((ord, pos)) AS f FROM t WHERE ttext NOT IN (SELECT ttext FROM lex_entries) GROUP BY ttext),
vocab AS (SELECT ttext, seq FROM lex_entries
          UNION ALL SELECT ttext, (SELECT max(seq) FROM lex_entries) + row_number() OVER (ORDER BY f) FROM first),
written AS (SELECT post_id, ord, generate_subscripts(list_append(tokens, '<END>'), 1) AS rnk,
                   unnest(list_append(tokens, '<END>')) AS ttext
            FROM recs_s WHERE key_ok),
filled AS (SELECT seqs.seq AS post_seq, rnk, arg_max(ttext, ord) AS ttext
           FROM written JOIN seqs ON seqs.post_id = written.post_id GROUP BY ALL),
filled_ids AS (SELECT post_seq, rnk::INTEGER AS rnk, vocab.seq AS tok_id FROM filled JOIN vocab ON vocab.ttext = filled.ttext)
SELECT post_seq, rnk, tok_id FROM filled_ids
UNION ALL
SELECT DISTINCT ON (post_seq, rnk) post_seq, rnk, tok_id FROM post_positions p
WHERE NOT EXISTS (SELECT 1 FROM filled_ids f WHERE f.post_seq = p.post_seq AND f.rnk = p.rnk)"""

MERGE_NGRAM_COUNTS = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{_OCCURRENCES},
delta AS (SELECT dir, gram, count(*) AS add FROM occ GROUP BY dir, gram)
SELECT coalesce(s.dir, d.dir)::INTEGER AS dir, coalesce(s.gram, d.gram) AS gram,
       (coalesce(s.myval, 0) + coalesce(d.add, 0))::BIGINT AS cnt, s.seq IS NULL AS is_new
FROM sg s FULL OUTER JOIN delta d ON s.dir = d.dir AND s.gram = d.gram"""

MERGE_TOKEN_COUNTERS = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{_OCCURRENCES},
delta AS (SELECT dir, gram, count(*) AS add FROM occ GROUP BY dir, gram),
marked AS (SELECT d.gram[-1] AS ttext, d.add, s.seq IS NULL AS is_new
           FROM delta d LEFT JOIN sg s ON s.dir = d.dir AND s.gram = d.gram),
per AS (SELECT ttext, sum(add) AS add, count(*) FILTER (WHERE is_new) AS new_nodes FROM marked GROUP BY ttext)
SELECT per.ttext, (coalesce(l.rcnt, 0) + per.add)::BIGINT AS rcnt, (coalesce(l.ncnt, 0) + per.new_nodes)::BIGINT AS ncnt
FROM per LEFT JOIN lex_entries l ON l.ttext = per.ttext"""

ASSIGN_NODE_IDS = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{_OCCURRENCES},
first AS (SELECT dir, gram, min((ord, CASE WHEN dir = 1 THEN 0 ELSE 1 END, pos, -n)) AS f FROM occ GROUP BY dir, gram),
fresh AS (SELECT f.dir, f.gram, f.f FROM first f LEFT JOIN sg s ON s.dir = f.dir AND s.gram = f.gram WHERE s.seq IS NULL)
SELECT dir::INTEGER AS dir, gram, seq FROM sg
UNION ALL
SELECT dir::INTEGER, gram, (SELECT max(seq) FROM chain_nodes) + row_number() OVER (ORDER BY f) FROM fresh"""

GROWTH_BY_BATCH = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
{_OCCURRENCES},
fwd AS (SELECT batch_no, gram FROM occ WHERE dir = 1),
first_gram AS (SELECT gram, min(batch_no) AS b FROM fwd WHERE gram NOT IN (SELECT gram FROM sg WHERE dir = 1) GROUP BY gram),
toks AS (SELECT batch_no, unnest(tokens) AS ttext FROM recs),
first_tok AS (SELECT ttext, min(batch_no) AS b FROM toks WHERE ttext NOT IN (SELECT ttext FROM lex_entries) GROUP BY ttext),
b AS (SELECT batch_no, count(*) AS records FROM recs GROUP BY batch_no)
SELECT b.batch_no::INTEGER AS batch_no, b.records::BIGINT AS records,
       (SELECT count(*) FROM fwd WHERE fwd.batch_no = b.batch_no)::BIGINT AS occurrences,
       (SELECT count(*) FROM first_tok WHERE first_tok.b = b.batch_no)::BIGINT AS new_tokens,
       (SELECT count(*) FROM first_gram WHERE first_gram.b = b.batch_no)::BIGINT AS new_ngrams
FROM b"""

NEXT_TOKEN_ACCURACY = f"""WITH {_RECS},
last AS (SELECT max(batch_no) AS b FROM recs_s),
{occurrences_cte("tocc", "(SELECT s FROM recs_s, last WHERE batch_no < last.b)")},
train AS (SELECT gram[1 : len(gram) - 1] AS ctx, gram[-1] AS nxt, count(*) AS cnt FROM tocc WHERE n >= 2 GROUP BY gram),
best AS (SELECT ctx, arg_min(nxt, (-cnt, nxt)) AS pred FROM train GROUP BY ctx),
test_p AS (SELECT ord, s, unnest(generate_series(2, len(s))) AS i FROM recs_s, last WHERE batch_no = last.b),
hist AS (SELECT ord, i, j, s[i - j : i - 1] AS ctx FROM test_p, generate_series(1, 3) g(j) WHERE i - j >= 1),
cands AS (SELECT hist.ord, hist.i, hist.j, best.pred FROM hist JOIN best ON best.ctx = hist.ctx),
chosen AS (SELECT ord, i, max(j) AS j, arg_max(pred, j) AS pred FROM cands GROUP BY ord, i),
scored AS (SELECT coalesce(c.j, 0) AS context_len, c.pred = t.s[t.i] AS hit
           FROM test_p t LEFT JOIN chosen c ON c.ord = t.ord AND c.i = t.i)
SELECT context_len::INTEGER AS context_len, count(*)::BIGINT AS predictions,
       count(*) FILTER (WHERE hit)::BIGINT AS correct
FROM scored GROUP BY context_len"""

# Interpolated model trained on the batches before the last: weights 0.1, 0.2,
# 0.3, 0.4 for 0..3 tokens of history, renormalised over the histories a
# position has; the 0-token term is the add-one unigram with one unknown slot.
HELDOUT_PERPLEXITY = f"""WITH {_RECS},
last AS (SELECT max(batch_no) AS b FROM recs_s),
{occurrences_cte("tocc", "(SELECT s FROM recs_s, last WHERE batch_no < last.b)")},
train AS (SELECT gram, count(*) AS cnt FROM tocc GROUP BY gram),
stats AS (SELECT coalesce(sum(cnt), 0) AS n, count(*) AS v FROM train WHERE len(gram) = 1),
test_p AS (SELECT ord, s, unnest(generate_series(2, len(s))) AS i FROM recs_s, last WHERE batch_no = last.b),
c AS (SELECT ord, i, s[i] AS w, j, CASE WHEN j = 0 THEN [] ELSE s[i - j : i - 1] END AS h
      FROM test_p, generate_series(0, 3) g(j) WHERE j <= i - 1),
cj AS (SELECT c.ord, c.i, c.j, num.cnt AS cf, den.cnt AS ch
       FROM c LEFT JOIN train num ON num.gram = list_append(c.h, c.w) LEFT JOIN train den ON den.gram = c.h),
probs AS (SELECT ord, i, [0.1, 0.2, 0.3, 0.4][j + 1] AS lam,
                 CASE WHEN j = 0 THEN (coalesce(cf, 0) + 1)::DOUBLE / (stats.n + stats.v + 1)
                      WHEN ch > 0 THEN coalesce(cf, 0)::DOUBLE / ch ELSE 0.0 END AS p
          FROM cj, stats),
per AS (SELECT ord, i, sum(lam * p) / sum(lam) AS pp FROM probs GROUP BY ord, i)
SELECT (SELECT b FROM last)::INTEGER AS batch_no, count(*)::BIGINT AS positions,
       sum(ln(pp)) AS log_likelihood, exp(-sum(ln(pp)) / count(*)) AS perplexity FROM per"""
