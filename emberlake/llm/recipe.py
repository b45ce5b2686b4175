"""Operator settings used by the built-in queries and the corpus pipeline."""

import os

from pyspark.sql import SparkSession

from emberlake.llm.mixing import TargetShares, TemperedShares
from emberlake.llm.piece_model import PieceModel
from emberlake.llm.url_filter import ALLOW, BLOCK, UrlRule

# Temperature sampling downweights large sources and topics; languages use fixed target proportions.
MIX_TARGETS = {
    "source": TemperedShares(0.7),
    "lang": TargetShares({"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}),
    "topic": TemperedShares(0.9),
}
MIX_BUDGET_SHARE = 0.6

URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)

TOKENIZER_FILE = "piece_bpe_32k.model"


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return PieceModel.load(spark, f"{folder}/{TOKENIZER_FILE}")
