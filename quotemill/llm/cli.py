"""Prepare text for model training: each command reads one Parquet table and writes a new folder.

Tables and folders are paths or Hadoop URIs. A folder that holds an earlier result is never overwritten.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.chat import format_conversations
from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.language_id import identify_language, train_language_model
from quotemill.llm.near_dedup import drop_near_duplicates
from quotemill.llm.packing import assemble_sequences, pack_documents
from quotemill.llm.pieces import sample_pieces
from quotemill.llm.quality_classifier import (
    PASS_SCORE,
    drop_low_quality,
    train_quality_model,
)
from quotemill.llm.quality_rules import filter_by_rules
from quotemill.llm.token_store import TokenStore
from quotemill.llm.warc import WebArchive

Arguments = argparse.Namespace


def rules(docs: DataFrame, arguments: Arguments) -> None:
    """Keep the documents that pass the quality rules."""
    filter_by_rules(docs).write.parquet(arguments.target)


def classify(docs: DataFrame, arguments: Arguments) -> None:
    """Keep the documents that resemble trusted ones."""
    trusted_ids = docs.sparkSession.read.parquet(arguments.trusted)
    model = train_quality_model(_get_training_table(docs, arguments), trusted_ids)
    drop_low_quality(docs, model, arguments.pass_score).write.parquet(arguments.target)


def language(docs: DataFrame, arguments: Arguments) -> None:
    """Add each document's predicted language, learnt from the documents that have a lang."""
    model = train_language_model(_get_training_table(docs, arguments))
    identify_language(docs, model).write.parquet(arguments.target)


def dedup(docs: DataFrame, arguments: Arguments) -> None:
    """Keep one document of those that differ only in white space."""
    drop_exact_duplicates(docs).write.parquet(arguments.target)


def near_dedup(docs: DataFrame, arguments: Arguments) -> None:
    """Keep one document of each class of near copies."""
    drop_near_duplicates(docs).write.parquet(arguments.target)


def pack(docs: DataFrame, arguments: Arguments) -> None:
    """Pack the documents' token ids into training sequences, one to a row."""
    pieces = pack_documents(
        docs, arguments.tokenizer, arguments.end_id, arguments.capacity
    )
    assemble_sequences(pieces).write.parquet(arguments.target)


def tokenize(docs: DataFrame, arguments: Arguments) -> None:
    """Write the documents' token ids to a token store, in order of doc_id."""
    TokenStore(docs.sparkSession, arguments.target).write(
        docs, arguments.tokenizer, arguments.end_id
    )


def segment(docs: DataFrame, arguments: Arguments) -> None:
    """Add a sampled SentencePiece segmentation to each document."""
    sample_pieces(docs, arguments.model, seed=arguments.seed).write.parquet(
        arguments.target
    )


def chat(turns: DataFrame, arguments: Arguments) -> None:
    """Format rows of conv_id, turn, role and text as training text with a loss mask."""
    format_conversations(turns, turns_per_part=arguments.turns_per_part).write.parquet(
        arguments.target
    )


def archive(pages: DataFrame, arguments: Arguments) -> None:
    """Write rows of page_id, url and html to compressed WARC files."""
    WebArchive(pages.sparkSession, arguments.target).write(pages)


def _get_training_table(docs: DataFrame, arguments: Arguments) -> DataFrame:
    return (
        docs.sparkSession.read.parquet(arguments.learn_from)
        if arguments.learn_from
        else docs
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m quotemill.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[DataFrame, Arguments], None]) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument("source", help="the table to read")
        options.add_argument("target", help="the new folder to write")
        return options

    for run in (rules, dedup, near_dedup, archive):
        command(run)

    classifier = command(classify)
    classifier.add_argument(
        "--trusted",
        required=True,
        help="table with the doc_id of documents known to be good",
    )
    classifier.add_argument(
        "--pass-score", type=float, default=PASS_SCORE, help="lowest score that is kept"
    )
    for options in (classifier, command(language)):
        options.add_argument(
            "--learn-from",
            help="table of documents to learn from (default: the source)",
        )

    packer = command(pack)
    packer.add_argument(
        "--capacity", type=int, default=4096, help="most tokens in a sequence"
    )
    for options in (packer, command(tokenize)):
        options.add_argument(
            "--tokenizer",
            required=True,
            help="local vocabulary file of the tokenizers library",
        )
        options.add_argument(
            "--end-id", type=int, required=True, help="the id that ends each document"
        )

    options = command(segment)
    options.add_argument(
        "--model", required=True, help="local SentencePiece model file"
    )
    options.add_argument("--seed", type=int, default=0, help="give each epoch its own")

    command(chat).add_argument(
        "--turns-per-part",
        type=int,
        help="split conversations into parts of so many turns",
    )
    return parser


def main(command_line: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = build_parser().parse_args(command_line)
    spark = SparkSession.builder.appName("quotemill.llm").getOrCreate()
    arguments.run(spark.read.parquet(arguments.source), arguments)
