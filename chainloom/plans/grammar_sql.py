"""The token grammar and shared steps in DuckDB SQL, for the reference SQL of the jobs.

DuckDB's regular expressions (RE2) have neither possessive quantifiers nor
look-around. Neither is needed for the same tokens:

* every possessive run in the grammar is followed only by optional parts, so a
  greedy run finds the same match;
* the one look-ahead (an abbreviation followed by a dot and two letters or a
  non-ASCII letter) is replaced by a marker: such a dot is first rewritten to
  ``chr(1)``, which the grammar then treats as a full stop everywhere, and an
  abbreviation directly before a marker is matched by its own alternative
  (group 1) so the marker can be split off (lossless) or consumed (compat);
* a symbol run may not start with a backspace, so its first character comes
  from the symbol class without it.

The input text must not itself contain ``chr(1)``.
"""

from __future__ import annotations

_A = "[A-Za-z]"
_L = r"[A-Za-z\x{80}-\x{10FFFF}]"
_N = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_I = r"[0-9A-Za-z_$\x{80}-\x{10FFFF}]"
_G = r"[\x02-\x08\x0B\x0E-\x1F#$%&*+\-/<=>\\^_`|~\x7F]"
_G_FIRST = r"[\x02-\x07\x0B\x0E-\x1F#$%&*+\-/<=>\\^_`|~\x7F]"
_TAIL = _N + r"*(?:[.,](?:[0-9+\-]|" + _A + "[0-9])" + _N + "*)*"

# An abbreviation right before a marked dot (group 1).
_ABBREV_BEFORE_MARK = "(" + _L + _N + r"*(?:\." + _A + r")+)\x01"
_TOKEN = (
    _L + _N + r"*(?:\." + _A + "[0-9]" + _TAIL + r"|(?:\." + _A + r"){2,}\z|(?:\." + _A + r")+\.)?"
    + "|[0-9]" + _TAIL
    + "|[#@]" + _L + _I + "*"
    + "|[.,?!]?[#@]" + _G + "*"
    + r"|[.,?!\x01]+"
    + r"|['\":;(){}\[\]]"
    + "|" + _G_FIRST + _G + "*"
)
LOSSLESS_RE2 = _ABBREV_BEFORE_MARK + "|(" + _TOKEN + ")"
COMPAT_RE2 = _ABBREV_BEFORE_MARK + r"|([ \t\n\r]*[\f\x08][ \t\n\r\f\x08]*|" + _TOKEN + r")(?s:.)?|[ \t\n\r]+"
MARK_RE2 = r"\.([A-Za-z][A-Za-z\x{80}-\x{10FFFF}]|[^\x00-\x7F])"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _marked(col: str) -> str:
    return f"regexp_replace({col}, {quote(MARK_RE2)}, chr(1) || '\\1', 'g')"


def lossless_tokens(col: str) -> str:
    """SQL expression: the lossless tokens of text column ``col``."""
    m = _marked(col)
    r = quote(LOSSLESS_RE2)
    return (
        f"flatten(list_transform(list_zip(regexp_extract_all({m}, {r}, 1), regexp_extract_all({m}, {r}, 2)), "
        f"lambda z: CASE WHEN z[1] <> '' THEN [z[1], '.'] ELSE [replace(z[2], chr(1), '.')] END))"
    )


def compat_tokens(col: str) -> str:
    """SQL expression: the compat tokens of text column ``col``."""
    m = _marked(col)
    r = quote(COMPAT_RE2)
    return (
        f"list_filter(list_transform(list_zip(regexp_extract_all({m}, {r}, 1), regexp_extract_all({m}, {r}, 2)), "
        f"lambda z: CASE WHEN z[1] <> '' THEN z[1] ELSE replace(z[2], chr(1), '.') END), lambda t: t <> '')"
    )


def padded(tokens: str) -> str:
    """SQL expression: ``<END>``, the tokens, ``<END>``."""
    return f"(['<END>'] || {tokens} || ['<END>'])"


def occurrences_cte(name: str, source: str, seq_col: str = "s", extra: str = "") -> str:
    """A CTE ``name`` of forward occurrences ``(..extra, pos, n, gram)`` of sequences in ``source``."""
    pre = f"{extra}, " if extra else ""
    return (
        f"{name}_p AS (SELECT {pre}{seq_col} AS _s, unnest(generate_series(1, len({seq_col}))) AS pos FROM {source}),\n"
        f"{name} AS (SELECT {pre}pos, n, _s[pos - n + 1 : pos] AS gram FROM "
        f"(SELECT {pre}_s, pos, unnest(generate_series(1, least(pos, 4))) AS n FROM {name}_p))"
    )


# Keyed lines cut at their first two tabs, with field count and cast keys.
_ID_SHAPE = r"^[+-]?[0-9]+$"
_DATE_SHAPE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(Z|[+-][0-9]{2}(?::[0-9]{2})?)?)?$"
)


def keyed_fields_cte(name: str = "fields", feed: str = "post_feed") -> str:
    """CTE ``name``: ``ord, batch_no, line, n_fields, id_field, date_field, text`` of every feed line."""
    return f"""{name}_a AS (
  SELECT ord, batch_no, line,
         (length(line) - length(replace(line, chr(9), '')) + 1)::INTEGER AS n_fields,
         instr(line, chr(9)) AS _p1
  FROM {feed}),
{name}_b AS (
  SELECT *, CASE WHEN _p1 > 0 THEN substr(line, _p1 + 1) END AS _rest FROM {name}_a),
{name} AS (
  SELECT ord, batch_no, line, n_fields,
         CASE WHEN _p1 > 0 THEN substr(line, 1, _p1 - 1) ELSE line END AS id_field,
         CASE WHEN _rest IS NULL THEN NULL
              WHEN instr(_rest, chr(9)) > 0 THEN substr(_rest, 1, instr(_rest, chr(9)) - 1)
              ELSE _rest END AS date_field,
         CASE WHEN _rest IS NOT NULL AND instr(_rest, chr(9)) > 0
              THEN substr(_rest, instr(_rest, chr(9)) + 1) END AS text
  FROM {name}_b)"""


def cast_id(field: str) -> str:
    """SQL expression: the id as BIGINT, or NULL."""
    return f"CASE WHEN regexp_matches(trim({field}), {quote(_ID_SHAPE)}) THEN TRY_CAST(trim({field}) AS BIGINT) END"


def cast_date(field: str) -> str:
    """SQL expression: the date as a zone-less UTC TIMESTAMP, or NULL."""
    t = f"trim({field})"
    day = f"regexp_extract({t}, {quote(_DATE_SHAPE)}, 1)"
    clock = f"regexp_extract({t}, {quote(_DATE_SHAPE)}, 2)"
    zone = f"regexp_extract({t}, {quote(_DATE_SHAPE)}, 3)"
    local = f"TRY_CAST({day} || ' ' || CASE WHEN {clock} <> '' THEN {clock} ELSE '00:00:00' END AS TIMESTAMP)"
    hours = f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE CAST(substr({zone}, 2, 2) AS INTEGER) END"
    minutes = f"CASE WHEN length({zone}) = 6 THEN CAST(substr({zone}, 5, 2) AS INTEGER) ELSE 0 END"
    sign = f"CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END"
    return (
        f"CASE WHEN regexp_matches({t}, {quote(_DATE_SHAPE)}) AND {hours} <= 23 AND {minutes} <= 59 "
        f"AND {clock} NOT LIKE '24:%' "
        f"THEN {local} - to_minutes(({sign} * ({hours} * 60 + {minutes}))::BIGINT) END"
    )


def keyed_records_cte(name: str = "recs", feed: str = "post_feed") -> str:
    """CTE ``name``: well-formed keyed records with tokens, padded sequence and cast keys."""
    return f"""{keyed_fields_cte(name + "_f", feed)},
{name} AS (
  SELECT ord, batch_no, text, {lossless_tokens("text")} AS tokens,
         {cast_id("id_field")} AS post_id, {cast_date("date_field")} AS post_date
  FROM {name}_f WHERE n_fields >= 3),
{name}_s AS (
  SELECT *, {padded("tokens")} AS s, post_id IS NOT NULL AND post_date IS NOT NULL AS key_ok FROM {name})"""


# Stored grams: follow par links from the two direction roots.
STORED_GRAMS_CTE = """sg(seq, dir, gram, myval, path_min) AS (
  SELECT n.seq, CASE WHEN n.par = 1 THEN 1 ELSE -1 END, [t.ttext], n.myval, n.myval
  FROM chain_nodes n JOIN lex_entries t ON t.seq = n.tok
  WHERE n.par IN (1, -1) AND n.seq NOT IN (0, 1, -1)
  UNION ALL
  SELECT n.seq, sg.dir, list_append(sg.gram, t.ttext), n.myval, least(sg.path_min, n.myval)
  FROM sg JOIN chain_nodes n ON n.par = sg.seq JOIN lex_entries t ON t.seq = n.tok
  WHERE n.seq NOT IN (0, 1, -1) AND len(sg.gram) < 4)"""
