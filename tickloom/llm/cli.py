"""CLI for the corpus operators. Each command reads Parquet tables and writes a new Parquet directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickloom.llm import (
    language,
    lines,
    mixing,
    model_files,
    near_duplicates,
    packing,
    quality,
    sharding,
)
from tickloom.llm.dataflow import set_default_arrow_batch_size, write_table
from tickloom.llm.embeddings import find_embedding_duplicates
from tickloom.llm.line_index import LineIndex
from tickloom.llm.simhash import find_hamming_neighbours, simhash
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.session import get_spark
from tickloom.sources.parquet import write_partitioned

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(job: Callable[..., None]) -> Callable[..., None]:
    """Register ``job`` as a subcommand. Parameters after ``spark`` are positional, or options if they have defaults."""
    _COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@_command
def fit_language(
    spark: SparkSession, documents: str, model: str, documents_per_language: int = 2000
) -> None:
    """Train a language identification model on the documents that have a lang label."""
    fitted_model = language.fit_language_model(
        spark.read.parquet(documents), documents_per_language=documents_per_language
    )
    model_files.save_language_model(spark, fitted_model, model)


@_command
def identify_language(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Add each document's predicted language and its probability."""
    loaded_model = model_files.load_language_model(spark, model)
    write_table(
        language.identify_language(spark.read.parquet(documents), loaded_model), output
    )


@_command
def fit_quality(
    spark: SparkSession, documents: str, labels: str, model: str, label: str = "quality"
) -> None:
    """Train a quality classifier on the documents and their binary (0 or 1) labels."""
    fitted_model = quality.fit_quality_model(
        spark.read.parquet(documents), spark.read.parquet(labels), label
    )
    model_files.save_quality_model(spark, fitted_model, model)


@_command
def score_quality(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Add each document's predicted probability of the positive class (label 1)."""
    loaded_model = model_files.load_quality_model(spark, model)
    write_table(
        quality.score_quality(spark.read.parquet(documents), loaded_model), output
    )


@_command
def drop_common_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_chars: int = 20,
    min_documents: int = 3,
) -> None:
    """Remove the lines that several documents share, except from the last of them."""
    write_table(
        lines.drop_common_lines(
            spark.read.parquet(documents), min_chars, min_documents
        ),
        output,
    )


@_command
def drop_seen_lines(
    spark: SparkSession, documents: str, index: str, output: str, min_chars: int = 20
) -> None:
    """Remove already indexed lines from a new batch, and add the batch's lines to the index."""
    write_table(
        lines.drop_seen_lines(
            spark.read.parquet(documents), LineIndex(spark, index), min_chars
        ),
        output,
    )


@_command
def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    write_table(
        near_duplicates.drop_near_duplicates(
            spark.read.parquet(documents), shingle_words, threshold
        ),
        output,
    )


@_command
def remove_passages(
    spark: SparkSession, documents: str, output: str, window: int = 50
) -> None:
    """Remove long passages that also appear in a document with a lower ID."""
    write_table(remove_repeated_passages(spark.read.parquet(documents), window), output)


@_command
def fingerprint(
    spark: SparkSession, documents: str, output: str, radius: int = 3
) -> None:
    """Write each document's SimHash to OUTPUT/fingerprints and its Hamming neighbours to OUTPUT/neighbours."""
    fingerprints = spark.read.parquet(documents).select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    write_table(fingerprints, f"{output}/fingerprints")
    write_table(
        find_hamming_neighbours(spark.read.parquet(f"{output}/fingerprints"), radius),
        f"{output}/neighbours",
    )


@_command
def group_embeddings(
    spark: SparkSession, embeddings: str, output: str, threshold: float = 0.98
) -> None:
    """Add each vector's near-duplicate count within its label, its cluster, and a flag for whether to keep it."""
    write_table(
        find_embedding_duplicates(spark.read.parquet(embeddings), threshold), output
    )


@_command
def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    *weights: str,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
) -> None:
    """Mix sources given as SOURCE=WEIGHT, writing one directory per shuffled shard. Unlisted sources are excluded."""
    docs = spark.read.parquet(documents)
    source_weights = {
        source: float(weight)
        for source, _, weight in (entry.rpartition("=") for entry in weights)
    }
    plan = mixing.plan_mix(docs, source_weights, total_share, max_epochs)
    if unknown_sources := sorted(
        set(source_weights) - {share.source for share in plan.shares}
    ):
        raise ValueError(f"No document has any of the sources {unknown_sources}.")
    write_partitioned(
        mixing.sample_mix(docs, plan).sortWithinPartitions("shard", "position"),
        output,
        ["shard"],
    )


@_command
def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    max_bytes: int = sharding.DEFAULT_MAX_BYTES,
) -> None:
    """Write the documents as size-limited shards with a manifest."""
    sharding.write_shards(
        sharding.shard_documents(spark.read.parquet(documents), max_bytes), output
    )


@_command
def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    max_tokens: int = 2048,
    end_id: int = 1,
) -> None:
    """Tokenize the documents and pack them into training sequences."""
    write_table(
        packing.pack_documents(
            spark.read.parquet(documents), max_tokens=max_tokens, end_id=end_id
        ),
        output,
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parsed_args = vars(_build_parser().parse_args(argv))
    job = _COMMANDS[parsed_args.pop("command")]
    spark = spark or get_spark()
    set_default_arrow_batch_size(spark)
    bound_args = inspect.signature(job).bind_partial(spark)
    bound_args.arguments.update(parsed_args)
    job(*bound_args.args, **bound_args.kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(
                    param.name,
                    nargs="+" if param.kind is param.VAR_POSITIONAL else None,
                )
            else:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=param.annotation,
                    default=param.default,
                    help="(%(default)s)",
                )
    return parser
