"""Run one training-data operator on a folder of tables, and store its result as a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.primitives.scratch import scratch_scope
from tillbook.session import build_session

COMMANDS = {
    "extract": queries.page_texts,
    "toxicity": queries.toxicity_scores,
    "exact-dedup": queries.exact_duplicate_groups,
    "near-dedup": queries.near_duplicate_groups,
    "substring-dedup": queries.trimmed_texts,
    "fingerprints": queries.document_sketches,
    "chat": queries.chat_examples,
    "mix": queries.tempered_mix,
    "pack": queries.packed_pieces,
    "shards": queries.training_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    epilog = "\n".join(
        f"{name:17}{inspect.getdoc(query)}" for name, query in COMMANDS.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tillbook.llm", description=__doc__, epilog=epilog, formatter_class=formatter
    )
    parser.add_argument("command", choices=COMMANDS, metavar="command")
    parser.add_argument(
        "data_dir",
        help="a folder with documents, labels, pages or conversations as <name>.parquet",
    )
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"tillbook {args.command}")
    with scratch_scope(spark):
        if args.command == "shards":
            queries.training_shards(spark, args.data_dir, args.output)
        else:
            COMMANDS[args.command](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
