"""Removal of paragraphs that repeat, exactly or nearly, across a corpus.

A paragraph is a long line of a text, or the short lines in a row up to a blank
or a long one, as in wrapped text, verse and lists. Its MinHash signature, the least values of its
word runs under several hash functions, is cut into bands; paragraphs that
agree in a whole band are candidates. With 14 bands of 3 values a pair at a
similarity of 0.8 is missed with a chance of 4 in 100,000. Candidates are
verified on their full sets of word runs, and of each component of near copies
the first paragraph stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.components import connected_components
from chainloom.llm.families import in_blocks, sorted_ties, verified_links
from chainloom.llm.lines import remove_lines
from chainloom.llm.words import chunks, flat_texts, line_offsets, mix, shingles, word_hashes
from chainloom.session import discard, materialize

BANDS, ROWS = 14, 3
#: Shorter paragraphs are headings, list items and set phrases, which repeat by right.
MIN_WORDS = 20

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def paragraph_bounds(words: np.ndarray, of_text: np.ndarray, min_words: int) -> np.ndarray:
    """The first lines of all paragraphs, and the number of lines at the end.

    ``words`` counts the words of each line, ``of_text`` has the ``n + 1``
    bounds of each text's lines. A blank line is a paragraph without words.
    """
    alone = (words >= min_words) | (words == 0)
    first = alone.copy()
    first[1:] |= alone[:-1]
    first[of_text[:-1][np.diff(of_text) > 0]] = True
    return np.append(np.flatnonzero(first), len(words))


def minhash_bands(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Band values of each set of hashes ``values[bounds[i]:bounds[i + 1]]``, none of them empty."""
    out = np.empty((len(bounds) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        joined = np.zeros(len(bounds) - 1, np.uint64)
        for factor in _FACTORS[band * ROWS : (band + 1) * ROWS]:
            least = np.minimum.reduceat((values * factor) ^ ((values * factor) >> np.uint64(32)), bounds[:-1])
            joined = mix(joined + least)
        out[:, band] = joined
    return out


def sign_paragraphs(docs: DataFrame, width: int, min_words: int, lower: bool) -> DataFrame:
    """``doc_id, line, n_lines, n, s1, s2, bands`` for each paragraph of at least ``min_words`` words.

    ``line`` is the paragraph's first line. ``n`` counts its distinct runs of
    ``width`` words; ``s1`` and ``s2`` are equal for equal sets.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for low, high in chunks(offsets):
                part = data[offsets[low] : offsets[high]]
                lines, of_text = line_offsets(part, offsets[low : high + 1] - offsets[low])
                hashes, words = word_hashes(part, lines, lower)
                edges = paragraph_bounds(np.diff(words), of_text, min_words)
                long = np.flatnonzero(np.diff(words[edges]) >= min_words)
                if not len(long):
                    continue
                values, bounds = shingles(hashes, words[edges], width)
                sets = [np.unique(values[bounds[i] : bounds[i + 1]]) for i in long]
                sizes = np.array([len(s) for s in sets])
                flat, ends = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
                line = edges[long]
                text = np.searchsorted(of_text, line, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(low + text)),
                        pa.array((line - of_text[text]).astype(np.int32)),
                        pa.array((edges[long + 1] - line).astype(np.int32)),
                        pa.array(sizes),
                        pa.array(np.add.reduceat(flat, ends[:-1]).view(np.int64)),
                        pa.array(np.add.reduceat(mix(flat ^ np.uint64(1)), ends[:-1]).view(np.int64)),
                        pa.ListArray.from_arrays(
                            np.arange(len(long) + 1, dtype=np.int32) * BANDS,
                            minhash_bands(flat, ends).view(np.int64).reshape(-1),
                        ),
                    ],
                    ["doc_id", "line", "n_lines", "n", "s1", "s2", "bands"],
                )

    return docs.mapInArrow(sign, "doc_id bigint, line int, n_lines int, n bigint, s1 bigint, s2 bigint, bands array<bigint>")


def pick_paragraphs(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``doc_id, line, n_lines, id, family, left, right``) with the ``text`` of each paragraph; texts are shuffled once."""
    place = ["id", "family", "left", "right"]
    picks = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line", "n_lines", *place)).alias("picks"))
    # The outer transform names the split text, so that it is split once and not for every paragraph.
    found = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.transform(
            "picks",
            lambda p: F.struct(
                *[p[c].alias(c) for c in place], F.array_join(F.slice(lines, p["line"] + 1, p["n_lines"]), "\n").alias("text")
            ),
        ),
    )
    return texts.join(picks, "doc_id").select(F.inline(F.flatten(found)))


def repeated_paragraphs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    min_words: int = MIN_WORDS,
    lower: bool = True,
    with_lengths: bool = False,
) -> DataFrame:
    """``id_col, line, component_id, kept`` for each paragraph that has a near copy, and ``n_lines`` if wanted.

    A line of ``min_words`` words or more is a paragraph, and so are the
    shorter lines in a row between such lines and blank ones. ``line`` is the
    paragraph's first line, from 0, ``n_lines`` their number, ``component_id``
    the least id of a document that holds a paragraph of the same component,
    and ``kept`` marks the first one, by id and line. Two paragraphs are
    linked when 100 times the number of runs of ``width`` words that both have
    is at least ``percent`` times the number that either has.

    Texts that are null, empty or without a paragraph of ``min_words`` words,
    and rows without an id, give no rows. The paragraphs of a repeated row are
    the same paragraphs, not copies. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter(
        "doc_id is not null and text is not null"
    )
    # Written once, so that the numbers given to classes of equal paragraphs hold.
    sketched = materialize(sign_paragraphs(texts, width, min_words, lower), "paragraphs")
    alike = ["n", "s1", "s2"]
    sizes = sketched.groupBy(*alike).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("held"))
    heads = materialize(sizes.withColumn("id", F.monotonically_increasing_id()), "classes")
    first = sketched.join(heads.drop("held"), [*alike, "doc_id"])
    banded = materialize(first.select("id", "doc_id", "line", "n_lines", "n", "bands"), "class-bands")
    # The bands are most of the bytes, and only these classes need them from here on.
    signed = materialize(sketched.drop("bands"), "signed")
    discard(sketched)
    keys = banded.select("id", F.posexplode("bands").alias("band", "value"))
    keys = keys.select("id", F.col("value").bitwiseXOR(F.xxhash64("band")).alias("key"))
    families = connected_components(sorted_ties(keys)).select(F.col("node").alias("id"), F.col("component").alias("family"))
    # One paragraph stands for its class, also where the text holds it twice.
    members = materialize(
        banded.join(families, "id")
        .groupBy("id", "doc_id", "n", "family")
        .agg(F.min(F.struct("line", "n_lines")).alias("place"))
        .select("id", "doc_id", "n", "family", "place.*"),
        "members",
    )
    discard(banded)
    wanted = members.select("id", "doc_id", "line", "n_lines").join(in_blocks(members.select("id", "family", "n")), "id")
    links = verified_links(pick_paragraphs(texts, wanted), width, percent, lower)
    found = connected_components(links).withColumnRenamed("node", "id")
    grouped = materialize(
        heads.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")), "components"
    )
    # A component is worth a row where it has two paragraphs, of one class or of several.
    totals = materialize(
        grouped.groupBy("component").agg(F.sum("held").alias("held"), F.min("doc_id").alias("component_id")).filter("held > 1"),
        "totals",
    )
    repeated = grouped.join(totals.drop("held"), "component").select(*alike, "component", "component_id")
    rows = materialize(
        signed.join(materialize(repeated, "repeated"), alike)
        .select("doc_id", "line", "n_lines", "component", "component_id")
        .distinct(),
        "repeated-paragraphs",
    )
    firsts = materialize(
        rows.groupBy("component")
        .agg(F.min(F.expr("if(doc_id = component_id, line, null)")).alias("first"), F.count(F.lit(1)).alias("held"))
        .filter("held > 1"),
        "first-paragraphs",
    )
    return rows.join(firsts, "component").select(
        F.col("doc_id").alias(id_col),
        "line",
        "component_id",
        ((F.col("doc_id") == F.col("component_id")) & (F.col("line") == F.col("first"))).alias("kept"),
        *["n_lines"] * with_lengths,
    )


def remove_repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the paragraphs that repeat an earlier one."""
    gone = repeated_paragraphs(docs, id_col, text_col, with_lengths=True).filter("not kept")
    return remove_lines(docs, gone, id_col, text_col)
