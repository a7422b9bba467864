"""Command-line loader: fold text lines into a stored model under a load mode.

    python -m chainloom load --input LINES --store STORE [--model TABLES]
        [--mode 0-7] [--start S] [--on-short-line skip|stop] [--profile lossless|compat]
        [--encoding utf-8|latin1] [--max-token-length N]

``--input`` is a folder or file of text lines (one record per line; keyed
modes expect ``id TAB date TAB text``). The first run of a store starts from
the stored model in ``--model`` (a table folder with ``lex_entries``,
``chain_nodes``, ``post_registry`` and ``post_positions``) or, without it,
from an empty model. Each run publishes one new version and prints the lines
consumed, skipped and loaded. ``spark.checkpoint.dir`` must name a shared
folder; spark-submit passes it with ``--conf``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import functions as F

from chainloom.operators import records as R
from chainloom.operators.model import MODES
from chainloom.plans.loads import fold_and_publish, input_mark
from chainloom.session import build_session
from chainloom.sources.store import ModelStore, init_model, source_model
from chainloom.sources.text_files import read_text_lines


def _base_model(spark, store: ModelStore, model_dir: str | None):
    latest = store.latest()
    if latest is not None:
        return latest
    if model_dir:
        return source_model(spark, model_dir)
    seed = init_model(spark)
    tables = {"token": seed.token, "node": seed.node, "posts": seed.posts, "posts_token": seed.posts_token}
    return store.publish(seed, tables, "seed")


def load(args: argparse.Namespace) -> dict:
    """Run one load; returns the line counts and the published version."""
    spark = build_session(app_name="chainloom-load")
    store = ModelStore(spark, args.store)
    base = _base_model(spark, store, args.model)
    lines = read_text_lines(spark, args.input, args.encoding)
    total = lines.count()
    lines = R.skip_lines(lines, args.start)
    keyed = args.mode != 0
    quarantine = None
    if keyed and args.on_short_line == "stop":
        first = R.first_short_ord(lines)
        if first is not None:
            lines = lines.filter(F.col("ord") < F.lit(first))
    if keyed:
        records, quarantine = R.keyed_records(lines), R.short_lines(lines)
    else:
        records = R.plain_records(lines)
    loaded = records.count()
    mark = input_mark(spark.read.text(args.input))
    options = (args.mode, args.start, args.on_short_line, args.profile, args.encoding, args.max_token_length)
    tag = f"cli:{mark}:{':'.join(map(str, options))}"
    if store.has_tag(tag):
        loaded = 0
    model = fold_and_publish(
        base, records, args.mode, store, tag, profile=args.profile, max_len=args.max_token_length, quarantine=quarantine
    )
    skipped = min(max(args.start, 0), total)
    return {"total": skipped + loaded, "skipped": skipped, "loaded": loaded, "version": model.version}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chainloom")
    commands = parser.add_subparsers(dest="command", required=True)
    p = commands.add_parser("load", help="fold text lines into a stored model")
    p.add_argument("--input", required=True, help="folder or file of text lines")
    p.add_argument("--store", required=True, help="model store folder (versions and manifest)")
    p.add_argument("--model", help="table folder of the model to start from, on a store's first run")
    p.add_argument("--mode", type=int, default=0, choices=sorted(MODES), help="1 forward, 2 reverse, 4 posts")
    p.add_argument("--start", type=int, default=0, help="lines to skip first (resume)")
    p.add_argument("--on-short-line", choices=("skip", "stop"), default="skip",
                   help="keyed lines with fewer than three fields: quarantine and go on, or end the load there")
    p.add_argument("--profile", choices=("lossless", "compat"), default="lossless")
    p.add_argument("--encoding", choices=("utf-8", "latin1"), default="utf-8", help="of the input; latin1 reads one character per byte")
    p.add_argument("--max-token-length", type=int, help="cut longer tokens into pieces of this length")
    args = parser.parse_args(argv)
    if args.command == "load":
        print(json.dumps(load(args)))
