"""Command-line interface for the text operators: ``python -m spinmart.llm COMMAND INPUT OUTPUT``.

Each command reads a Parquet table and writes a new one with its changes applied: rejected documents are
dropped and texts are rewritten. Commands can therefore be chained, and an interrupted pipeline can resume
from its last complete table. An existing output is never overwritten.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spinmart.llm import cleaning
from spinmart.llm.html_text import extract_main_text
from spinmart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from spinmart.llm.tokenization import Tokenizer
from spinmart.session import build_session


def _read(path: str) -> DataFrame:
    return (SparkSession.getActiveSession() or build_session()).read.parquet(path)


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of each web page as a document."""
    return (
        extract_main_text(pages)
        .withColumn("doc_id", pages[args.id_column])
        .drop("html")
    )


def _rules(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that are outliers for their language and source."""
    return cleaning.filter_by_quality_rules(docs, args.spreads)


def _classify(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that a co-trained quality classifier rejects."""
    return cleaning.filter_by_quality_score(docs, _read(args.labels), args.threshold)


def _detoxify(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that a factorization machine classifies as toxic."""
    return cleaning.drop_toxic_documents(docs, _read(args.labels), args.threshold)


def _near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(args.width, args.threshold))


def _passage_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return cleaning.deduplicate_passages(docs, args.min_words)


def _byte_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove byte spans that appear earlier in the same or another document."""
    return cleaning.deduplicate_byte_spans(docs, args.min_bytes)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain benchmark text, or remove only the matching spans."""
    transform = (
        cleaning.cut_benchmark_text
        if args.cut
        else cleaning.keep_uncontaminated_documents
    )
    return transform(docs, _read(args.benchmark), args.width)


def _mask_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask credentials that appear to be live."""
    return cleaning.mask_live_secrets(docs, args.repository_column, args.owner_column)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the SentencePiece token ids for each text."""
    return Tokenizer(docs.sparkSession, args.model).encode(docs)


def _decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Add the text decoded from each row's SentencePiece token ids."""
    return Tokenizer(rows.sparkSession, args.model).decode(rows)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="spinmart.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[DataFrame, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("input", metavar="INPUT", help="a Parquet table")
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the result"
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("extract", _extract).add_argument(
        "--id-column", default="page_id", help="becomes doc_id"
    )
    add_command("rules", _rules).add_argument(
        "--spreads", type=float, default=3.0, help="how far out the cutoffs lie"
    )
    for name, action, threshold in (
        ("classify", _classify, 0.5),
        ("detoxify", _detoxify, 0.3),
    ):
        classifier = add_command(name, action)
        classifier.add_argument(
            "--labels",
            required=True,
            help="a Parquet table of doc_id, quality and toxic",
        )
        classifier.add_argument(
            "--threshold", type=float, default=threshold, help="the score that decides"
        )
    near_dedup = add_command("near-dedup", _near_dedup)
    near_dedup.add_argument(
        "--width", type=int, default=SimilarityConfig.width, help="words per shingle"
    )
    near_dedup.add_argument(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="the least similarity",
    )
    add_command("passage-dedup", _passage_dedup).add_argument(
        "--min-words", type=int, default=50
    )
    add_command("byte-dedup", _byte_dedup).add_argument(
        "--min-bytes", type=int, default=100
    )
    decontaminate = add_command("decontaminate", _decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="a Parquet table of item_id and text"
    )
    decontaminate.add_argument("--width", type=int, default=10, help="words per window")
    decontaminate.add_argument(
        "--cut", action="store_true", help="keep the rest of a contaminated document"
    )
    mask_secrets = add_command("mask-secrets", _mask_secrets)
    mask_secrets.add_argument("--repository-column", default="doc_id")
    mask_secrets.add_argument("--owner-column", default="source")
    for name, action in (("encode", _encode), ("decode", _decode)):
        add_command(name, action).add_argument(
            "--model", help="a SentencePiece model, if not the one in TOKENIZER_DIR"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    args.action(_read(args.input), args).write.parquet(args.output)
