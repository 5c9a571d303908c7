"""Run a corpus job that reads a Parquet table or a folder of archives and writes a new output."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topcut.llm import (
    bpe,
    embeddings,
    extraction,
    language,
    mixing,
    quality,
    simhash,
    warc,
)
from topcut.llm.secret_ledger import SecretLedger
from topcut.llm.token_counts import RankFileTokenizer, TokenRollup
from topcut.llm.vocabulary import Vocabulary
from topcut.session import build_session


def _table(path: str) -> DataFrame:
    return build_session().read.parquet(path)


def _archive(options: argparse.Namespace) -> None:
    """Write pages as WARC archives, deduplicating payloads."""
    warc.write_archives(_table(options.input), options.output)


def _unpack(options: argparse.Namespace) -> None:
    """Read WARC archives into a table of intact records and any corruption found."""
    warc.read_archives(build_session(), options.input).write.parquet(options.output)


def _extract(options: argparse.Namespace) -> None:
    """Extract plain article text from pages."""
    extraction.extract_articles(_table(options.input)).write.parquet(options.output)


def _identify(options: argparse.Namespace) -> None:
    """Identify the languages of documents and of the spans within them."""
    model = language.train(_table(options.labelled))
    language.identify_languages(_table(options.input), model).write.parquet(
        options.output
    )


def _filter(options: argparse.Namespace) -> None:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    docs = _table(options.input)
    quality_results = quality.evaluate_quality(docs, fence_width=options.fence_width)
    quality.drop_rejected(docs, quality_results).write.parquet(options.output)


def _dedup(options: argparse.Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    docs = _table(options.input)
    simhash.drop_near_duplicates(
        docs, simhash.find_near_duplicates(docs)
    ).write.parquet(options.output)


def _link(options: argparse.Namespace) -> None:
    """Cluster embeddings by cosine similarity."""
    embeddings.link_vectors(_table(options.input), options.cosine).write.parquet(
        options.output
    )


def _scan(options: argparse.Namespace) -> None:
    """List the locations of secrets in texts, scanning only content not yet in the ledger."""
    ledger = SecretLedger(build_session(), options.ledger)
    ledger.scan(_table(options.input), options.by).write.parquet(options.output)


def _redact(options: argparse.Namespace) -> None:
    """Redact secrets in documents, scanning only content not yet in the ledger."""
    ledger = SecretLedger(build_session(), options.ledger)
    ledger.redact(_table(options.input)).write.parquet(options.output)


def _mix(options: argparse.Namespace) -> None:
    """Downsample or upsample documents so each source has its target share of words."""
    docs = _table(options.input)
    weights = F.create_map(
        *(F.lit(item) for pair in dict(options.weight).items() for item in pair)
    )

    def add_weights(sources: DataFrame) -> DataFrame:
        return sources.withColumn(
            "weight", F.coalesce(weights[F.col("source")], F.lit(1.0))
        )

    plan = mixing.plan_mix(docs, add_weights, options.budget, options.max_repeats)
    mixing.apply_mix(docs, plan).write.parquet(options.output)


def _encode(options: argparse.Namespace) -> None:
    """Encode documents as token ids."""
    bpe.encode(_table(options.input), Vocabulary(options.tokenizer)).write.parquet(
        options.output
    )


def _decode(options: argparse.Namespace) -> None:
    """Decode token ids into readable text."""
    texts = bpe.decode(
        _table(options.input), Vocabulary(options.tokenizer), readable=True
    )
    texts.write.parquet(options.output)


def _count(options: argparse.Namespace) -> None:
    """Update the output's token totals with a batch of new or revised documents."""
    tokenizers = [RankFileTokenizer.load(path) for path in options.tokenizer]
    rollup = TokenRollup(build_session(), options.output, tokenizers)
    is_deleted = F.col(options.deleted) if options.deleted else False
    is_new = rollup.commit(options.batch, _table(options.input), is_deleted)
    print(f"Batch {options.batch} {'is now' if is_new else 'was already'} counted")


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, separator, weight = text.rpartition("=")
    if not separator or not float(weight) >= 0:
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=WEIGHT with a weight from 0: {text}"
        )
    return source, float(weight)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job's subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="python -m topcut.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="path to read")
        subparser.add_argument("output", help="path to write")
        subparser.set_defaults(run=handler)
        return subparser

    add_job("archive", _archive)
    add_job("unpack", _unpack)
    add_job("extract", _extract)
    add_job("identify", _identify).add_argument(
        "--labelled",
        required=True,
        metavar="PATH",
        help="table of text and lang to learn from",
    )
    add_job("filter", _filter).add_argument(
        "--fence-width",
        type=float,
        default=quality.IQR_MULTIPLIER,
        help="in interquartile ranges",
    )
    add_job("dedup", _dedup)
    add_job("link", _link).add_argument(
        "--cosine",
        type=float,
        default=embeddings.THRESHOLD,
        help="the least that links",
    )

    scan = add_job("scan", _scan)
    redact = add_job("redact", _redact)
    scan.add_argument(
        "--by", nargs="+", default=["doc_id"], help="columns that locate a text"
    )
    for secrets_parser in (scan, redact):
        secrets_parser.add_argument(
            "--ledger", required=True, metavar="DIR", help="kept between runs"
        )

    mix = add_job("mix", _mix)
    mix.add_argument(
        "--weight",
        type=_parse_source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
        help="may be repeated; other sources weigh 1",
    )
    mix.add_argument(
        "--budget", type=float, default=mixing.BUDGET, help="times the input's words"
    )
    mix.add_argument(
        "--max-repeats", type=int, default=mixing.MAX_REPEATS, help="per document"
    )

    for bpe_parser in (add_job("encode", _encode), add_job("decode", _decode)):
        bpe_parser.add_argument(
            "--tokenizer", required=True, metavar="FILE", help="a word-end BPE"
        )

    count = add_job("count", _count)
    count.add_argument(
        "--batch", required=True, help="a name that is counted only once"
    )
    count.add_argument(
        "--tokenizer", required=True, nargs="+", metavar="FILE", help="rank files"
    )
    count.add_argument(
        "--deleted", metavar="COLUMN", help="true for documents to take out"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    options.run(options)
