"""Run one corpus operator from a source to a target.

Sources and targets are Parquet tables unless a command says otherwise. Commands that filter or
redact preserve all columns, so they can be chained. Existing output is never overwritten.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lodgeflow.llm import (
    decontamination,
    licenses,
    packing,
    quality,
    repeats,
    secret_scans,
    simhash,
    token_files,
    toxicity,
    warc,
)
from lodgeflow.session import get_session
from lodgeflow.sources.outputs import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _drop_near_duplicates(args: argparse.Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    deduped_df = simhash.drop_near_duplicates(
        _read(args.source), args.shingle_words, args.max_distance
    )
    deduped_df.write.parquet(args.target)


def _remove_repeats(args: argparse.Namespace) -> None:
    """Write each document's repeated spans and its bytes with those spans removed."""
    repeats.remove_repeats(_read(args.source), args.min_bytes).write.parquet(
        args.target
    )


def _decontaminate(args: argparse.Namespace) -> None:
    """Drop documents that overlap with a benchmark item."""
    documents = _read(args.source)
    benchmark = _read(args.benchmark)
    clean_df = decontamination.drop_contaminated(
        documents, benchmark, args.window_words
    )
    clean_df.write.parquet(args.target)


def _scan_licenses(args: argparse.Namespace) -> None:
    """Detect the license families and notices in each document."""
    documents = _read(args.source)
    model = licenses.train_license_model(documents)
    licenses.scan_licenses(documents, model).write.parquet(args.target)


def _drop_toxic(args: argparse.Namespace) -> None:
    """Train a toxicity classifier on the labelled documents and drop toxic documents."""
    documents = _read(args.source)
    model = toxicity.train_toxicity(documents, _read(args.labels))
    toxicity.drop_toxic(documents, model, args.threshold).write.parquet(args.target)


def _score_quality(args: argparse.Namespace) -> None:
    """Write each document's quality metrics, failed rules and verdict, and print rule accuracies."""
    scored_df, model = quality.judge_quality(
        _read(args.source), threshold=args.threshold
    )
    scored_df.write.parquet(args.target)
    for rule, accuracy in zip(model.rules, model.accuracies):
        print(f"{rule.name}: {accuracy:.3f}")


def _redact_secrets(args: argparse.Namespace) -> None:
    """Redact secrets in all documents, scanning only texts not yet recorded in the ledger."""
    ledger = Table(get_session(), args.ledger)
    secret_scans.redact_secrets(_read(args.source), ledger).write.parquet(args.target)


def _write_tokens(args: argparse.Namespace) -> None:
    """Tokenize the documents and write a directory of bit-packed token files."""
    token_files.write_token_files(
        _read(args.source), args.target, args.tokenizer, args.end_id
    )


def _pack_documents(args: argparse.Namespace) -> None:
    """Pack the documents and write the sequences and certificates tables under the target."""
    packed = packing.pack_documents(
        _read(args.source), args.tokenizer, args.capacity, args.end_id
    )
    packing.assemble_sequences(packed.pieces).write.parquet(f"{args.target}/sequences")
    packed.certificates.write.parquet(f"{args.target}/certificates")


def _archive_pages(args: argparse.Namespace) -> None:
    """Append pages to a directory of WARC files."""
    warc.archive_pages(_read(args.source), args.target, args.min_revisit_bytes)


def _extract_pages(args: argparse.Namespace) -> None:
    """Extract a table of pages from a WARC file or directory, resolving revisit records."""
    warc.read_archived_pages(get_session(), args.source).write.parquet(args.target)


def _read(path: str) -> DataFrame:
    return get_session().read.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodgeflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str, **defaults: float
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_option in ("source", "target", *path_options):
            subparser.add_argument(f"--{path_option}", required=True)
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            help_text = f"default: {default}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )

    add_command(
        "drop-near-duplicates",
        _drop_near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    add_command("remove-repeats", _remove_repeats, min_bytes=repeats.MIN_BYTES)
    add_command(
        "decontaminate",
        _decontaminate,
        "benchmark",
        window_words=decontamination.WINDOW_WORDS,
    )
    add_command("scan-licenses", _scan_licenses)
    add_command("drop-toxic", _drop_toxic, "labels", threshold=toxicity.THRESHOLD)
    add_command("judge-quality", _score_quality, threshold=quality.THRESHOLD)
    add_command("redact-secrets", _redact_secrets, "ledger")
    add_command("write-tokens", _write_tokens, "tokenizer", end_id=token_files.END_ID)
    add_command(
        "pack",
        _pack_documents,
        "tokenizer",
        capacity=packing.CAPACITY,
        end_id=packing.END_ID,
    )
    add_command("archive", _archive_pages, min_revisit_bytes=0)
    add_command("extract", _extract_pages)
    return parser
