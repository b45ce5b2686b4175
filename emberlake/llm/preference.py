"""Formatting pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt. What follows in each becomes its
completion, with a mask over the characters that a model is to be trained on. Only built-in functions are used.

A pair is normally one row. So that no conversation has to fit one task, one of thousands of turns may come in
numbered *parts*; its formatted parts, joined in order, then give the same prompt and completions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    equal_null,
    exists,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from emberlake.functions.columns import column
from emberlake.operators.joins import lookup_join
from emberlake.operators.ordered import OrderedGroups, sum_before
from emberlake.runtime.scratch import materialize

TURNS_PER_PART = 4_096

_RESULT_COLUMNS = (
    "prompt_turns",
    "prompt",
    "chosen",
    "rejected",
    "chosen_mask",
    "rejected_mask",
    "status",
)
_STATUS_CHECK_COLUMNS = ("differs", "chosen_replies", "rejected_replies", "forged")


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``start``, role, ``after_role``, text, ``end`` and ``separator``. By default, ChatML.

    The text and the end mark of the ``trained_roles`` count towards the loss.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    unknown_role: str = "unknown"

    def rendered(self, turns: Column) -> Column:
        """The text of an array of turns."""
        return array_join(transform(turns, self._turn), "")

    def mask(self, turns: Column) -> Column:
        """The ``start`` and the exclusive ``end``, in code points from 0, of each trained span of ``rendered``."""

        def after(state: Column, turn: Column) -> Column:
            following = state["offset"] + length(self._turn(turn))
            end = following - len(self.separator)
            span = struct(
                (end - len(self.end) - length(turn["text"])).alias("start"),
                end.alias("end"),
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            spans = when(is_trained, concat(state["spans"], array(span))).otherwise(
                state["spans"]
            )
            return struct(following.alias("offset"), spans.alias("spans"))

        no_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            turns, struct(lit(0).alias("offset"), no_spans.alias("spans")), after
        )["spans"]

    def is_forged(self, turns: Column) -> Column:
        """Whether a turn holds the template's own marks, by which it could pose as other turns."""
        marks = lit([mark for mark in (self.start, self.end) if mark.strip()]).cast(
            "array<string>"
        )
        spoken = concat(turns["role"], turns["text"])
        return exists(
            marks, lambda mark: exists(spoken, lambda text: contains(text, mark))
        )

    def _turn(self, turn: Column) -> Column:
        closing = lit(self.end + self.separator)
        return concat(
            lit(self.start), turn["role"], lit(self.after_role), turn["text"], closing
        )


def collect_turns(
    turns: DataFrame,
    by: Sequence[str] = ("conv_id",),
    name: str = "turns",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """The ``role`` and ``text`` of each conversation's rows as an array, in the order of ``turn``.

    Every ``turns_per_part`` turns make one ``part`` and one row, however they are numbered. A repeated row counts
    once. Rows with the same number are ordered by role and text, and those without one come last. A null id names
    one conversation.
    """
    keys = [f"key_{place}" for place in range(len(by))]
    turn = struct(col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    parted = _with_part(
        turns.select(*map(column, by), turn).toDF(*keys, "turn"), keys, turns_per_part
    )
    spoken = transform(
        sort_array(collect_set("turn")),
        lambda each: each.dropFields("unnumbered", "turn"),
    )
    return parted.groupBy(*keys, "part").agg(spoken).toDF(*by, "part", name)


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    parts_of: Sequence[str] = (),
) -> DataFrame:
    """Replace the turn arrays ``chosen`` and ``rejected`` of every row by these columns, and pass the others on.

    - ``prompt_turns`` and ``prompt``: the longest run of leading turns that agree in role and text.
    - ``chosen`` and ``rejected``: the rest of each, so that prompt and completion give the whole conversation.
    - ``chosen_mask`` and ``rejected_mask``: the spans of each completion to train on. The prompt has none.
    - ``status``: ``ok``, or why the pair should not be trained on. It is ``identical``, has ``no_reply`` in a
      completion, or has ``forged_marks`` in a turn.

    Rows that agree in the columns ``parts_of`` are parts of one pair, in the order of their ``part``.

    A null conversation has no turns, a null turn is skipped, a null text is empty, and a null role is the template's
    unknown role. No row is dropped, and repeated rows are each formatted.
    """
    passed = [name for name in pairs.columns if name.lower() not in _RESULT_COLUMNS]
    sides = pairs.select(
        struct(*map(column, passed)).alias("passed"),
        *(
            _complete(col(side), template).alias(side)
            for side in ("chosen", "rejected")
        ),
    )
    split = (
        _extract_multipart_prompt(sides, parts_of, template)
        if parts_of
        else _extract_prompt(sides, lit(True), template)
    )
    status = (
        when(~col("differs"), "identical")
        .when(~col("chosen_replies") | ~col("rejected_replies"), "no_reply")
        .when(col("forged"), "forged_marks")
        .otherwise("ok")
    )
    prompt, *completions = col("prompt"), col("chosen"), col("rejected")
    texts = map(template.rendered, (prompt, *completions))
    results = (size(prompt), *texts, *map(template.mask, completions), status)
    return split.select(
        "passed.*",
        *(result.alias(name) for result, name in zip(results, _RESULT_COLUMNS)),
    )


def _with_part(turns: DataFrame, keys: Sequence[str], turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``. Conversations that need several are ranked in slices, and never in one task."""
    sizes = turns.groupBy(*keys).count()
    long_ones = materialize(
        sizes.where(col("count") > turns_per_part), "long-conversations"
    )
    if long_ones.isEmpty():
        return turns.selectExpr("*", "0L AS part")
    sized = lookup_join(turns, long_ones, keys, match_nulls=True)
    ordered = OrderedGroups.of(
        sized.where("count IS NOT NULL").drop("count").distinct(), keys, ["turn"]
    )
    placed = ordered.with_columns(place=sum_before(lit(1))).rows
    in_parts = placed.selectExpr(*keys, "turn", f"place div {turns_per_part} AS part")
    return (
        sized.where("count IS NULL")
        .selectExpr(*keys, "turn", "0L AS part")
        .union(in_parts)
    )


def _extract_prompt(
    sides: DataFrame, agreed_so_far: Column, template: ChatTemplate
) -> DataFrame:
    """Move the turns that both sides begin with to ``prompt``, and add the findings that decide the status."""
    agreement = array_append(zip_with("chosen", "rejected", equal_null), False)
    shared = (
        when(agreed_so_far, array_position(agreement, False) - 1)
        .otherwise(0)
        .cast("int")
    )
    rests = {
        side: expr(f"slice({side}, shared + 1, size({side}))")
        for side in ("chosen", "rejected")
    }
    split = sides.withColumn("shared", shared).withColumns(
        {"prompt": expr("slice(chosen, 1, shared)"), **rests}
    )
    findings = (
        size("chosen") + size("rejected") > 0,
        *(
            exists(side, lambda turn: turn["role"].isin(*template.trained_roles))
            for side in rests
        ),
        template.is_forged(concat("prompt", *rests)),
    )
    return split.withColumns(dict(zip(_STATUS_CHECK_COLUMNS, findings)))


def _extract_multipart_prompt(
    sides: DataFrame, parts_of: Sequence[str], template: ChatTemplate
) -> DataFrame:
    """``_split``, where a part follows its pair's first difference and has the findings of the whole pair."""
    keys = {f"key_{place}": col("passed")[name] for place, name in enumerate(parts_of)}
    parts = sides.withColumns({**keys, "part": col("passed")["part"]})

    def joined(rows: DataFrame, per_pair: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            rows, materialize(per_pair, "long-pairs"), list(keys), how, match_nulls=True
        )

    long_pairs = parts.where("part != 0").select(*keys).distinct()
    if long_pairs.isEmpty():
        return _extract_prompt(parts, lit(True), template)
    first_difference = F.min(when(col("chosen") != col("rejected"), col("part"))).alias(
        "parting"
    )
    partings = (
        joined(parts, long_pairs, "inner")
        .groupBy(*keys)
        .agg(first_difference, lit(True).alias("is_long"))
    )
    split = _extract_prompt(
        joined(parts, partings, "left"), expr("nvl(part <= parting, true)"), template
    )
    overall = (
        split.where("is_long")
        .groupBy(*keys)
        .agg(array(*map(bool_or, _STATUS_CHECK_COLUMNS)).alias("overall"))
    )
    of_whole_pair = {
        name: coalesce(col("overall")[place], name)
        for place, name in enumerate(_STATUS_CHECK_COLUMNS)
    }
    return joined(split, overall, "left").withColumns(of_whole_pair)


def _complete(turns: Column, template: ChatTemplate) -> Column:
    def filled(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.unknown_role))
        return struct(role.alias("role"), coalesce(turn["text"], lit("")).alias("text"))

    return coalesce(transform(array_compact(turns), filled), array())
