"""The command-line loader over a raw text file gives the hand-derived mode 7 model."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from chainloom.cli import main
from chainloom.sources.store import ModelStore
from test_fixtures import KEYED


def test_cli_load_mode7_from_text_file(spark, capsys):
    folder = tempfile.mkdtemp(prefix="cli-")
    path = os.path.join(folder, "keyed.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(KEYED) + "\n")
    store = os.path.join(folder, "store")
    main(["load", "--input", path, "--store", store, "--mode", "7", "--profile", "compat"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["total"] == 3 and report["loaded"] == 3 and report["skipped"] == 0
    m = ModelStore(spark, store).latest()
    assert (m.token.count(), m.node.count(), m.posts.count(), m.posts_token.count()) == (7, 49, 2, 7)
    assert m.node.agg(F.sum("myval")).first()[0] == 60
    # Running the same load again is recognised and publishes nothing new.
    main(["load", "--input", path, "--store", store, "--mode", "7", "--profile", "compat"])
    assert ModelStore(spark, store).latest().version == m.version


def test_cli_stop_rule_ends_the_load_at_the_first_short_line(spark, capsys):
    folder = tempfile.mkdtemp(prefix="cli-stop-")
    path = os.path.join(folder, "keyed.txt")
    # Made-up feed: a good line, a line with one field, then another good line.
    lines = ["1\t2020-01-01 10:00:00\ta b", "only one field", "2\t2020-01-02 10:00:00\tc d"]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    store = os.path.join(folder, "store")
    main(["load", "--input", path, "--store", store, "--mode", "4", "--on-short-line", "stop"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (report["total"], report["skipped"], report["loaded"]) == (1, 0, 1)
    posts = ModelStore(spark, store).latest().posts.collect()
    assert [r["post_id"] for r in posts] == [1]


def test_cli_reads_latin1_and_cuts_long_tokens(spark, capsys):
    folder = tempfile.mkdtemp(prefix="cli-latin1-")
    path = os.path.join(folder, "lines.txt")
    with open(path, "wb") as fh:
        fh.write("é ".encode("latin-1") + b"w" * 600 + b"\n")
    store = os.path.join(folder, "store")
    main(["load", "--input", path, "--store", store, "--encoding", "latin1", "--max-token-length", "255"])
    texts = {r["ttext"] for r in ModelStore(spark, store).latest().token.collect()}
    assert texts == {"", "<END>", "<BEG>", "é", "w" * 255, "w" * 90}
    # New content under the same path is loaded.
    with open(path, "wb") as fh:
        fh.write(b"more\n")
    main(["load", "--input", path, "--store", store])
    assert "more" in {r["ttext"] for r in ModelStore(spark, store).latest().token.collect()}
