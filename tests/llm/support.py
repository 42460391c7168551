"""Helpers for building small test corpora."""

import os
import re
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lapsewatch.session import create_small_df

# Synthetic edge cases: null, blank, mixed scripts, combining marks and special token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "\n\nTwo  spaces,\ttabs\r\nand   breaks \n\n end ",
    "It's we'RE they'll 'round ''s rock'n'roll o'l 've 'v!",
    "İstanbul ΟΔΥΣΣΕΥΣ ǅ Straße é ́a 한국어 하 日本語。 😀😀 ½ ٣ 2024",
    "no break     em　 \x1c \x85 nul\x00 é é.",
    "a<|endoftext|>b <|startoftext|>\n\n<|endoftext|> <|ENDOFTEXT|> <|end<|endoftext|>oftext|>",
]


def corpus(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a constant string column for each of the space-separated ``column_names``."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def generate_random_text(rng: Random, n_words: int) -> str:
    """Generate ``n_words`` random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghiélmnoprstu", k=6)) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    """Return the token IDs of each full text, using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_fuzz_strings(count: int, seed: int = 1) -> list[str]:
    """Generate random strings from characters that tokenizers handle specially."""
    rng = Random(seed)
    fragments = [
        *"aeRrvlstdmİΣé'''.,!<1 \n\t ́日😀",
        "  ",
        "the",
        "tion",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(count)]
