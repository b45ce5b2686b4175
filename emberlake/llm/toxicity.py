"""Toxicity scoring based on the clauses matched by the grammar from ``build_abuse_grammar``.

A text's *evidence* is its expected number of abusive clauses, and its *density* is that number per thousand
characters. Labels are used to learn additional insults and to calibrate both features into a probability. Scoring
reads each text once and requires no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from math import exp, inf, log

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    expr,
    log1p,
    when,
    xxhash64,
)

from emberlake.functions.columns import column
from emberlake.llm.abuse_grammar import (
    INSULT,
    OTHER,
    VIOLENCE,
    WORD_CLASSES,
    GrammarWeights,
    build_abuse_grammar,
)
from emberlake.llm.calibration import Calibration, calibrate
from emberlake.llm.documents import get_valid_labels, utf8_or_empty
from emberlake.llm.tasks import annotate, ship_package, slices
from emberlake.operators.ranking import head_rows
from emberlake.runtime.scratch import release_materialized, materialize

MAX_TRAINING_ROWS = 50_000
# A term is a whole word or a stem: a prefix followed by this marker, matching inflected and compound forms.
STEM_MARK = "-"
STEM_LENGTHS = range(3, 9)
# Each term is modelled as either an insult (this fraction of its documents is toxic) or independent of the label.
INSULT_PRECISION = 0.9
INSULT_PRIOR_ODDS = 1e-3
# A document's toxicity is attributed to terms with at least this fraction of its top-scoring term's log-odds.
ATTRIBUTION_SHARE = 0.1

_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r"\w+(?:'\w+)?|[^\w\s]")
_PLAIN_WORD = ((OTHER, 0.0),)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: grammar weights, additional ``insults`` with their log-probabilities, and a calibration.

    The defaults support English and need no labels. For another language, set ``word_classes`` to the lower-case
    words of each grammar class.
    """

    weights: GrammarWeights = GrammarWeights()
    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: Calibration = Calibration(-3.0, (7.0, 0.0))
    word_classes: Mapping[str, str] = field(default_factory=WORD_CLASSES.copy)

    def score(
        self,
        docs: DataFrame,
        text_column: str = "text",
        carry: Sequence[str] | None = None,
    ) -> DataFrame:
        """Append ``evidence``, ``density``, ``worst_clause`` and ``score`` to the ``carry`` columns (default: all).

        The score ranges from 0 to 1 and depends only on the text. Text with no matching clause, including null or
        empty text, gets zero evidence, a null worst clause and the baseline score. Ties for the worst clause go to
        the first occurrence. Duplicate rows are preserved and get the same score.
        """
        result_ddl = "evidence double, density double, worst_clause string"
        features = annotate(
            docs, utf8_or_empty(text_column), _ClauseScorer(self), result_ddl, carry
        )
        return features.withColumn(
            "score", self.calibration.probability(*_log_features())
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    weights: GrammarWeights = GrammarWeights(),
    word_classes: Mapping[str, str] = WORD_CLASSES,
) -> ToxicityModel:
    """Fit the insult lexicon and calibration on at most ``max_training_rows`` labels, sampled by id hash.

    Null and conflicting labels are ignored, and texts are deduplicated. Return the default model unless both classes
    are present.
    """
    sample = head_rows(
        get_valid_labels(labels, id_column, label_column),
        [xxhash64("id"), "id"],
        max_training_rows,
    )
    texts = docs.select(
        column(id_column).alias("id"), utf8_or_empty(text_column).alias("text")
    )
    examples = materialize(
        texts.join(broadcast(sample), "id").select("label", "text").distinct(),
        "examples",
    )
    model = ToxicityModel(weights, word_classes=word_classes)
    toxic_rate = examples.agg(avg("label")).first()[0] or 0
    if 0 < toxic_rate < 1:
        model = replace(
            model,
            insults=_select_insults(
                examples, _find_candidate_insults(examples, toxic_rate)
            ),
        )
        scored = model.score(examples, carry=["label"])
        model = replace(
            model,
            calibration=calibrate(
                scored, _log_features(), model.calibration, step=0.05
            ),
        )
    release_materialized(examples)
    return model


def _log_features() -> list[Column]:
    return [log1p("evidence"), log1p("density")]


def _normalize_text(text: bytes) -> str:
    return text.decode(errors="replace").lower().replace("’", "'")


def _distinct_words(text: bytes) -> set[str]:
    return {
        token
        for token in set(_TOKEN.findall(_normalize_text(text)))
        if token[0].isalnum()
    }


def _word_and_stems(word: str) -> list[str]:
    """Return the word and its stems, most specific first."""
    return [
        word,
        *(
            word[:length] + STEM_MARK
            for length in reversed(STEM_LENGTHS)
            if len(word) > length
        ),
    ]


def _find_candidate_insults(examples: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Return the terms that are more likely than not to be insults, mapped to their log-odds.

    A stem is dropped if a longer term that it covers has equal or higher log-odds.
    """

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            freqs_by_label = Counter(), Counter()
            for label, text in zip(
                batch["label"].to_pylist(), batch["text"].to_pylist()
            ):
                freqs_by_label[label].update(_distinct_words(text))
            for label, doc_freqs in enumerate(freqs_by_label):
                if doc_freqs:
                    words, counts = zip(*doc_freqs.items())
                    yield pa.record_batch(
                        {
                            "word": words,
                            "label": [label] * len(words),
                            "documents": counts,
                        }
                    )

    ship_package(examples.sparkSession)
    toxic_llr = log(INSULT_PRECISION / toxic_rate)
    clean_llr = log((1 - INSULT_PRECISION) / (1 - toxic_rate))
    evidence = F.sum(
        col("documents")
        * when(col("label") == 1, toxic_llr).otherwise(min(clean_llr, 0))
    )
    counts = examples.mapInArrow(
        count_doc_frequencies, "word string, label long, documents long"
    )
    stems = (
        expr(f"IF(length(word) > {n}, left(word, {n}) || '{STEM_MARK}', NULL)")
        for n in STEM_LENGTHS
    )
    words = counts.groupBy("word").agg(evidence.alias("evidence"))
    terms = words.withColumn("term", explode(array("word", *stems)))
    odds = (
        terms.dropna()
        .groupBy("term")
        .agg(F.round(F.sum("evidence") + log(INSULT_PRIOR_ODDS), 6).alias("log_odds"))
    )
    candidates = dict(odds.where("log_odds > 0").collect())
    stem_term_pairs = (
        (stem, term)
        for term in candidates
        for stem in _word_and_stems(term)
        if stem != term
    )
    redundant_stems = {
        stem
        for stem, term in stem_term_pairs
        if candidates.get(stem, 0) <= candidates[term]
    }
    return {
        term: log_odds
        for term, log_odds in candidates.items()
        if term not in redundant_stems
    }


def _select_insults(
    examples: DataFrame, log_odds: dict[str, float]
) -> dict[str, float]:
    """Return the candidate terms that best explain at least one toxic text, with their insult log-probabilities.

    This filters out words that merely co-occur with insults, such as the other words of a heavily duplicated text.
    """

    def get_top_terms(text: bytes) -> tuple[list[str]]:
        terms = {
            max(_word_and_stems(word), key=lambda term: log_odds.get(term, 0))
            for word in _distinct_words(text)
        } & log_odds.keys()
        threshold = ATTRIBUTION_SHARE * max(map(log_odds.get, terms), default=0)
        return ([term for term in terms if log_odds[term] >= threshold],)

    top_df = annotate(
        examples.where("label = 1"),
        col("text"),
        get_top_terms,
        "terms array<string>",
        carry=[],
    )
    return {
        term: -log(1 + exp(-log_odds[term]))
        for (term,) in top_df.select(explode("terms")).distinct().collect()
    }


class _ClauseScorer:
    """Per-task callable that scores a text's clauses with the grammar."""

    def __init__(self, model: ToxicityModel):
        self.grammar = build_abuse_grammar(model.weights)
        self.lexicon = {
            term: [(INSULT, weight)] for term, weight in model.insults.items()
        }
        for symbol, words in model.word_classes.items():
            for word in words.split():
                self.lexicon.setdefault(word, []).append((symbol, 0.0))

    @cached_property
    def triggers(self) -> ahocorasick.Automaton:
        """Substring prefilter for insult and violence terms; the grammar needs at least one to accept a clause."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, entries in self.lexicon.items():
            if any(symbol in (INSULT, VIOLENCE) for symbol, _ in entries):
                automaton.add_word(term.removesuffix(STEM_MARK))
        automaton.make_automaton()
        return automaton

    def __call__(self, text: bytes) -> tuple[float, float, str | None]:
        normalized = _normalize_text(text)
        evidence = 0.0
        max_weight = -inf
        worst_clause = None
        for clause in filter(
            self.is_triggered,
            _CLAUSE.findall(normalized) if self.is_triggered(normalized) else (),
        ):
            weight = self.grammar.best_weight(
                map(self.readings, _TOKEN.findall(clause))
            )
            evidence += 1 / (1 + exp(-weight))
            if weight > max_weight:
                max_weight, worst_clause = weight, clause.strip()
        return evidence, 1_000 * evidence / (len(normalized) or 1), worst_clause

    def is_triggered(self, text: str) -> bool:
        return len(self.triggers) > 0 and any(self.triggers.iter(text))

    def readings(self, token: str) -> Sequence[tuple[str, float]]:
        return [
            entry
            for term in _word_and_stems(token)
            for entry in self.lexicon.get(term, ())
        ] or _PLAIN_WORD
