"""Rule-based URL filtering, with character-level language models as a fallback when no rule matches.

One variable-order Markov model is trained on accepted URLs and another on rejected ones. A URL's *log ratio* is the
per-character difference between its two log-likelihoods, calibrated into a probability on held-out URLs.

The models store every n-gram of all labelled URLs, so the table grows with the training data. Witten-Bell interpolation
weights each context against the next shorter one by its own counts, so the effective context length adapts to the data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    ln,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftright,
    size,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from emberlake.functions.columns import column
from emberlake.llm.calibration import Calibration, calibrate
from emberlake.llm.documents import text_or_empty, utf8_or_empty
from emberlake.llm.tasks import annotate_slices, ship_package, slices
from emberlake.operators.joins import lookup_join
from emberlake.runtime.scratch import release_materialized, materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
# An n-gram is packed into 64 bits (a leading 1, then one UTF-8 byte per character), limiting contexts to six bytes.
MAX_ORDER = 6
# N-grams with at least this share of scored positions are sent to every task; the rest are joined. Scores are the same.
MIN_SHARE = 1e-5
# Labelled URLs are hashed into this many folds, one of which is held out to fit the calibration.
CALIBRATION_FOLDS = 5

# Start and end sentinels for a URL; these bytes never occur in UTF-8.
_START, _END = b"\xfe", b"\xff"
# Model names, indexed by label.
_MODELS = ("accepted", "rejected")


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to a lower-case ``host`` and its subdomains, for paths prefixed by ``path``."""

    host: str
    path: str
    verdict: str


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` (the last two are null if unmatched).

    The host follows the first ``://`` and has ASCII letters lower-cased. A URL that is null or lacks ``://`` gets an
    empty host and path. Ties between rules of equal length go to the one listed first.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url, pattern = text_or_empty(url_column), "://([^/?#]*)([^?#]*)"
    host = translate(regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": regexp_extract(url, pattern, 2)})
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))

    def select_first_match(values: Iterable[str]) -> Column:
        return coalesce(
            *map(when, map(_matches_rule, sorted_rules), values),
            lit(None).cast("string"),
        )

    names = (rule.host + rule.path for rule in sorted_rules)
    verdicts = (rule.verdict for rule in sorted_rules)
    return parsed.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def _matches_rule(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier made of two language models and the calibration of their log-likelihood ratio.

    ``contexts`` is a scratch table with a map of next-character counts for each ``context`` and model.
    """

    order: int
    contexts: DataFrame
    min_share: float = MIN_SHARE
    calibration: Calibration = Calibration(0.0, (0.0,))

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Add ``accepted`` and ``rejected`` log-probabilities of each ``gram``'s last character to distinct rows."""

        def interpolate(model: str) -> Column:
            count = try_element_at(model, _last_character())
            mass = col(f"{model}_mass")
            discounted_prob = zeroifnull(count / mass)
            backoff_weight = coalesce(size(model) / mass, lit(1.0))
            return (discounted_prob + backoff_weight * col(f"{model}_chance")).alias(
                f"{model}_chance"
            )

        probs = grams.withColumns(
            {f"{model}_chance": lit(1 / 256) for model in _MODELS}
        )
        for length in range(self.order + 1):
            probs = self._with_context(probs, grams, length).select(
                *grams.columns, *map(interpolate, _MODELS)
            )
        return probs.select(
            *grams.columns, *(ln(f"{model}_chance").alias(model) for model in _MODELS)
        )

    def _with_context(self, df: DataFrame, grams: DataFrame, length: int) -> DataFrame:
        """Join ``df`` (one row per row of ``grams``) to the counts for its contexts of ``length`` characters."""
        lead_bit = 1 << 8 * length
        context = (
            shiftright("gram", 8)
            .bitwiseAND(lead_bit - 1)
            .bitwiseOR(lead_bit)
            .alias("context")
        )
        keyed = df.select("*", context)
        stats = self.contexts.where(col("context").between(lead_bit, 2 * lead_bit - 1))
        if length <= 1:
            # Safe to broadcast: there are at most 256 such contexts, regardless of the training set size.
            return keyed.join(broadcast(stats), "context", "left")
        if length >= self.order - 1:
            # N-grams that share such a context differ in at most two characters, so it cannot be a hot key.
            return keyed.join(stats, "context", "left")
        return lookup_join(keyed, stats, ["context"], keys_as_in=grams.select(context))

    def score(
        self,
        pages: DataFrame,
        url_column: str = "url",
        carry: Sequence[str] | None = None,
    ) -> DataFrame:
        """Append ``log_ratio`` and ``block_probability`` to the ``carry`` columns (default: all) of every row."""
        carry_cols = [
            name
            for name in (pages.columns if carry is None else carry)
            if name.lower() != "log_ratio"
        ]
        aliased_cols = (
            column(name).alias(f"_{i}") for i, name in enumerate(carry_cols)
        )
        keyed = pages.select(utf8_or_empty(url_column).alias("url"), *aliased_cols)
        ratios = self._url_ratios(keyed.select("url").distinct())
        scored = (
            keyed.join(ratios, "url", "left").drop("url").toDF(*carry_cols, "log_ratio")
        )
        return scored.withColumn(
            "block_probability", self.calibration.probability(col("log_ratio"))
        )

    def _url_ratios(self, urls: DataFrame) -> DataFrame:
        """Materialize the ``log_ratio`` of each distinct ``url``, scoring each n-gram only once."""
        grams = materialize(_count_longest_ngrams(urls, self.order), "scored-grams")
        difference = (col("rejected") - col("accepted")).alias("difference")
        gram_scores = materialize(
            self.log_probabilities(grams).select("gram", "count", difference),
            "judged-grams",
        )
        is_frequent = (
            col("count") >= self.min_share * grams.agg(F.sum("count")).scalar()
        )
        frequent_sums = _score_frequent_ngrams(
            urls, self.order, gram_scores.where(is_frequent).toArrow()
        )
        # Materialize the nondeterministic row ids so that both consumers see the same values.
        partial_scores = materialize(
            frequent_sums.withColumn("number", monotonically_increasing_id()),
            "url-parts",
        )

        rare_scores = partial_scores.select(
            "number", explode("rare_grams").alias("gram")
        ).join(gram_scores, "gram")
        rare_sums = rare_scores.groupBy("number").agg(
            F.sum("difference").alias("rare_sum")
        )
        ratio = (col("frequent_sum") + zeroifnull("rare_sum")) / (
            F.length("url") + len(_END)
        )
        url_scores = partial_scores.join(rare_sums, "number", "left").select(
            "url", ratio.alias("log_ratio")
        )
        ratios = materialize(url_scores, "url-ratios")
        release_materialized(grams, gram_scores, partial_scores)
        return ratios


def fit_url_model(
    labelled: DataFrame,
    url_column: str = "url",
    order: int = MAX_ORDER,
    min_share: float = MIN_SHARE,
) -> UrlModel:
    """Train on every row whose ``verdict`` is allow or block, without deduplicating URLs.

    The calibration is fitted on held-out URLs, which are then included in the final models. If the held-out set lacks
    either verdict, every probability is 0.5. ``min_share`` affects performance, not scores.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    url = utf8_or_empty(url_column)
    examples = labelled.where(col("verdict").isin(ALLOW, BLOCK)).select(
        (col("verdict") == BLOCK).cast("int").alias("label"),
        (pmod(xxhash64(url), lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
        url.alias("url"),
    )
    counts = materialize(_count_ngrams(examples, order), "url-grams")
    with scratch_scope():
        initial_model = UrlModel(
            order, _build_context_table(counts.where("NOT held_out")), min_share
        )
        holdout_scores = initial_model.score(
            examples.where("held_out"), carry=["label"]
        )
        calibration = calibrate(
            holdout_scores, [col("log_ratio")], initial_model.calibration, step=0.005
        )
    final_model = UrlModel(order, _build_context_table(counts), min_share, calibration)
    release_materialized(counts)
    return final_model


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, fall back to the model for unmatched URLs, and add ``log_ratio`` and ``block_probability``.

    If ``model`` is omitted, one is trained on the URLs that match a rule. A null URL is treated as empty, and a
    probability of exactly ``block_threshold`` is allowed. Duplicate rows are preserved and get the same verdict.
    """
    labelled = apply_rules(pages, rules, url_column)
    scored = (model or fit_url_model(labelled, url_column)).score(labelled, url_column)
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def ngrams(urls: Sequence[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield the packed n-grams at every URL character and end sentinel, for each context length from 0 to ``order``."""
    padded = np.frombuffer(
        b"".join(_START * order + url + _END for url in urls), np.uint8
    ).astype(np.int64)
    lengths = [len(url) + len(_END) for url in urls]
    positions = (
        np.arange(sum(lengths))
        + np.repeat(np.arange(1, len(urls) + 1), lengths) * order
    )
    packed = 0
    for offset in range(order + 1):
        packed = packed | padded[positions - offset] << 8 * offset
        yield packed | 1 << 8 * (offset + 1)


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    def count_per_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for group in (
                pa.table(batch)
                .group_by(["label", "held_out"])
                .aggregate([("url", "list")])
                .to_pylist()
            ):
                for packed in ngrams(group.pop("url_list"), order):
                    grams, counts = np.unique(packed, return_counts=True)
                    keys = {
                        name: pa.repeat(value, len(grams))
                        for name, value in group.items()
                    }
                    yield pa.record_batch({**keys, "gram": grams, "count": counts})

    ship_package(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        count_per_slice, "label long, held_out boolean, gram long, count long"
    )
    return partial_counts.groupBy("label", "held_out", "gram").agg(
        F.sum("count").alias("count")
    )


def _last_character() -> Column:
    return col("gram").bitwiseAND(0xFF)


def _build_context_table(counts: DataFrame) -> DataFrame:
    """Materialize ``UrlModel.contexts``. Row size is bounded because a context has at most 256 next characters."""
    model_counts = (
        F.sum(when(col("label") == label, col("count")))
        for label in range(len(_MODELS))
    )
    totals = counts.groupBy("gram").agg(*model_counts).toDF("gram", *_MODELS)

    def build_count_map(model: str) -> Column:
        entry = when(col(model).isNotNull(), struct(_last_character(), model))
        return map_from_entries(collect_list(entry)).alias(model)

    masses = (F.sum(col(model) + 1).alias(f"{model}_mass") for model in _MODELS)
    contexts = totals.groupBy(shiftright("gram", 8).alias("context")).agg(
        *map(build_count_map, _MODELS), *masses
    )
    return materialize(contexts, "url-contexts")


def _count_longest_ngrams(urls: DataFrame, order: int) -> DataFrame:
    def count_per_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *_, longest = ngrams(batch["url"].to_pylist(), order)
            yield pa.record_batch(
                list(np.unique(longest, return_counts=True)), names=["gram", "count"]
            )

    ship_package(urls.sparkSession)
    return (
        urls.mapInArrow(count_per_slice, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _score_frequent_ngrams(
    urls: DataFrame, order: int, frequent: pa.Table
) -> DataFrame:
    """Add ``frequent_sum`` (the total ``difference`` of a URL's ``frequent`` n-grams) and ``rare_grams`` (the rest)."""
    vocab, differences = (
        values.to_numpy()
        for values in frequent.select(["gram", "difference"]).sort_by("gram")
    )

    def score_batch(batch: np.ndarray) -> list[Sequence]:
        *_, grams = ngrams(batch, order)
        # N-grams that sort past the end of the vocabulary hit the appended 0 sentinel, which never equals an n-gram.
        indices = np.searchsorted(vocab, grams)
        is_rare = np.append(vocab, 0)[indices] != grams
        offsets = np.cumsum([0, *(len(url) + len(_END) for url in batch)])
        sums = np.add.reduceat(
            np.where(is_rare, 0.0, np.append(differences, 0.0)[indices]), offsets[:-1]
        )
        return [sums, np.split(grams[is_rare], np.cumsum(is_rare)[offsets[1:-1] - 1])]

    return annotate_slices(
        urls, col("url"), score_batch, "frequent_sum double, rare_grams array<long>"
    )
