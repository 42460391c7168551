"""Run a single corpus operator on Parquet input. See ``python -m lapsewatch.llm --help``."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.graph_search import search_graph
from lapsewatch.llm.licenses import scan_licenses
from lapsewatch.llm.line_dedup import dedup_lines
from lapsewatch.llm.minhash import SimilarityConfig
from lapsewatch.llm.mixing import Mixture, mix_sources, named_weights
from lapsewatch.llm.near_duplicates import find_near_duplicates
from lapsewatch.llm.nn_descent import build_graph
from lapsewatch.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lapsewatch.llm.pii import detect_pii
from lapsewatch.llm.pii_examples import generate_synthetic_examples
from lapsewatch.llm.pii_model import fit_detector
from lapsewatch.llm.quality import evaluate_quality
from lapsewatch.llm.token_counts import count_tokens
from lapsewatch.llm.token_files import write_token_files
from lapsewatch.session import build_session

_OPTIONS = {
    "input": {"required": True, "help": "Parquet table of documents or embeddings"},
    "output": {"required": True, "help": "a new folder for the result"},
    "tokenizer": {
        "required": True,
        "help": "JSON file, absolute or inside TOKENIZER_DIR",
    },
    "end-id": {"required": True, "type": int, "help": "the id that ends each document"},
    "length": {"type": int, "default": 1024, "help": "the most tokens in a sequence"},
    "shingle-words": {"type": int, "default": 5, "help": "the words in a shingle"},
    "weights": {
        "required": True,
        "type": json.loads,
        "help": "JSON object of weights by source",
    },
    "examples": {
        "help": "Parquet table of labelled (text, spans), in place of made-up ones"
    },
    "queries": {"required": True, "help": "Parquet table of (query_id, embedding)"},
}
_COMMANDS = {
    "quality": ("Measure each document and say whether to keep it.", ()),
    "licenses": ("Find license notices.", ()),
    "redact": ("Find and redact personal data.", ("examples",)),
    "dedup-lines": ("Delete later repeated runs of lines.", ()),
    "near-duplicates": ("Group near copies.", ("shingle-words",)),
    "mix": ("Mix sources to target weights.", ("weights",)),
    "count-tokens": ("Count each document's tokens.", ("tokenizer",)),
    "pack": (
        "Pack documents into training sequences.",
        ("tokenizer", "end-id", "length"),
    ),
    "write-tokens": ("Write binary token shards.", ("tokenizer", "end-id")),
    "neighbours": ("Find the ten nearest embeddings of each query.", ("queries",)),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "lapsewatch.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (summary, command_options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in ("input", "output", *command_options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = parser.parse_args(argv)

    df = (spark or build_session()).read.parquet(options.input)
    if options.command == "write-tokens":
        write_token_files(df, options.output, options.tokenizer, options.end_id)
    else:
        _run_command(df, options).write.parquet(options.output)


def _run_command(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    spark = df.sparkSession
    match options.command:
        case "quality":
            return evaluate_quality(df)
        case "licenses":
            return scan_licenses(df)
        case "redact":
            examples_df = options.examples and spark.read.parquet(options.examples)
            detector = fit_detector(examples_df or generate_synthetic_examples(spark))
            return detect_pii(df, detector).drop("text")
        case "dedup-lines":
            return dedup_lines(df)
        case "near-duplicates":
            return find_near_duplicates(df, SimilarityConfig(options.shingle_words))
        case "mix":
            return mix_sources(df, Mixture(named_weights(options.weights)))
        case "count-tokens":
            return count_tokens(df, options.tokenizer)
        case "pack":
            pieces = tokenize_into_pieces(
                df, options.tokenizer, options.length, options.end_id
            )
            return assemble_sequences(pack_pieces(pieces, options.length))
        case _:
            return search_graph(build_graph(df), spark.read.parquet(options.queries))


if __name__ == "__main__":
    main()
