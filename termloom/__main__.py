"""Command line: run one named job over a folder of tables.

    python -m termloom list
    python -m termloom run gap_encoded_posting_lists --data /data/tables --out /data/out/lists \\
        [--format parquet|lines] [--checkpoint-dir /shared/checkpoints] [--master local[8]]

``--data`` is a folder of tables, or of raw text files for ``text_file_offsets``
and ``index_text_folder``.  Results are Parquet tables; sharded lists get one folder per shard.
``--format lines`` writes text for the jobs that have a line form: posting
lists as ``(term,[[gap, tf, doc_len], ...])``, posting tuples as
``(term,doc_id,tf,doc_len)`` and statistics as ``(DocInfo,total_docs,avgdl)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from termloom.plans import corpus, documents, messages, retrieval, stored_index, streams, text_folders, tuples, vocabulary
from termloom.sources import sinks

MODULES = [documents, corpus, tuples, messages, streams, retrieval, vocabulary, stored_index, text_folders]

#: The text form of each job that has one.  Jobs whose rows carry more than a line can hold (blocks, windows) have none.
LINE_WRITERS = {
    "collect_posting_lists": sinks.write_posting_lists,
    "collect_posting_lists_distinct": sinks.write_posting_lists,
    "corpus_posting_lists": sinks.write_posting_lists,
    "gap_encoded_posting_lists": sinks.write_posting_lists,
    "index_text_folder": sinks.write_posting_lists,
    "index_messages_to_lists": sinks.write_posting_lists,
    "stream_documents_posting_lists": sinks.write_posting_lists,
    "upsert_message_index": sinks.write_posting_lists,
    "document_partitioned_posting_lists": sinks.write_sharded_posting_lists,
    "posting_list_lines": sinks.write_lines,
    "posting_tuple_rejects": sinks.write_lines,
    "publish_corpus_messages": sinks.write_lines,
    "publish_corpus_messages_read_start": sinks.write_lines,
    "index_id_prefixed_stream": sinks.write_posting_tuples,
    "index_message_stream": sinks.write_posting_tuples,
    "index_message_stream_occurrences": sinks.write_posting_tuples,
    "posting_occurrences": sinks.write_posting_tuples,
    "term_frequencies": sinks.write_posting_tuples,
    "collection_stats_report": sinks.write_collection_stats,
    "document_line_stats": sinks.write_collection_stats,
    "running_collection_stats": sinks.write_collection_stats,
}


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(p.default is not p.empty for p in params[2:]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termloom")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=["parquet", "lines"], default="parquet")
    run.add_argument("--checkpoint-dir")
    run.add_argument("--master")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    if args.format == "lines" and args.job not in LINE_WRITERS:
        parser.error(f"{args.job} has no line form; write it as parquet")
    from pyspark.sql import SparkSession

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"termloom-{args.job}").config("spark.sql.session.timeZone", "UTC").config(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = registry[args.job](spark, args.data)
    if args.format == "lines":
        LINE_WRITERS[args.job](df, args.out)
    elif "shard" in df.columns:
        sinks.write_table(df, args.out, partition_by=("shard",))
    else:
        sinks.write_table(df, args.out)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
