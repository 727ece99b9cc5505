"""Mix sources into a single training order, with weights that vary over the course of training.

A schedule gives a source's weight at evenly spaced times from 0 to 1, with linear interpolation in
between. Its integral determines the source's share of the budget, and its cumulative integral
determines how much of that share is consumed by a given time. Each source is a stream of shuffled
documents, repeated every epoch. Inverting the cumulative integral at a document's offset in that
stream gives its training position.

Only DataFrame operations are used, and no step gathers all sources, or all rows of a source, in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablefit.functions.hashing import DEFAULT_SEED
from tablefit.llm.corpus import WORD_PATTERN, texts
from tablefit.llm.scratch import materialize
from tablefit.llm.spreading import with_exclusive_prefix_sums
from tablefit.operators.lookup import Lookup

_ROW_KEY_COLUMNS = ["doc_id", "row_key"]


@dataclass(frozen=True)
class MixSettings:
    """The budget (a multiple of the corpus word count), maximum epochs per source, and shuffle seed."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = DEFAULT_SEED


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(texts(docs, "source").select("source").distinct(), "sources")
    ranked = with_exclusive_prefix_sums(
        sources, [asc_nulls_last("source")], rank=lit(1)
    )
    schedule_array = array(
        *(lit([float(weight) for weight in knots]) for knots in schedules)
    )
    schedule_index = (col("rank") % len(schedules)).cast("int")
    return ranked.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def plan_mix(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many words to sample from each row, and at which training positions.

    `schedules` has one row per ``source``, whose ``schedule`` holds two or more non-negative weights.
    Sources without a schedule are not sampled. Returns ``doc_id``, ``source``, ``size`` and
    ``source_size`` in words, the source's ``target``, the words ``taken`` over all epochs, and
    ``draws``, which holds each epoch's training ``position`` (0 to 1) and number of ``words`` sampled.
    Each draw covers the whole document, except the one truncated at the source's target.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources by weight. Texts with no words are never sampled. Duplicate rows are sampled separately.
    """
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    sizes = materialize(
        _with_row_key(docs).select(*_ROW_KEY_COLUMNS, "source", word_count),
        "document-sizes",
    )
    sort_keys = ["source", xxhash64(lit(settings.seed), "doc_id"), *_ROW_KEY_COLUMNS]
    doc_offsets = materialize(
        with_exclusive_prefix_sums(sizes, sort_keys, before=col("size")),
        "source-streams",
    )
    sources = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    sources = Lookup.build(schedules.select("source", "schedule"), ["source"]).attach(
        sources
    )
    plan = Lookup.build(_with_targets(sources, settings), ["source"]).attach(
        doc_offsets
    )

    def build_draw(epoch: Column) -> Column:
        start = epoch * col("source_size") + col("before") - col("source_start")
        n_words = least("size", F.round("target").cast("bigint") - start)
        target_fraction = try_divide(start + n_words / 2, F.round("target"))
        return struct(
            epoch.alias("epoch"), n_words.alias("words"), target_fraction.alias("due")
        )

    def add_position(draw: Column) -> Column:
        return draw.withField(
            "position", _invert_schedule_integral(draw["due"])
        ).dropFields("due")

    epoch_draws = transform(sequence(lit(0), lit(settings.max_epochs - 1)), build_draw)
    plan = plan.withColumn(
        "draws",
        transform(F.filter(epoch_draws, lambda draw: draw["words"] > 0), add_position),
    )
    words_taken = aggregate(
        "draws", lit(0).cast("bigint"), lambda total, draw: total + draw["words"]
    )
    return plan.select(
        *_ROW_KEY_COLUMNS,
        "source",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        "draws"
    )


def mix_documents(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row of `docs` per draw in `plan_mix`, globally sorted by training position.

    Texts are never truncated: a source's last draw is kept if it covers at least half of its document.
    """
    draws = plan_mix(docs, schedules, settings).select(
        *_ROW_KEY_COLUMNS, "size", inline("draws")
    )
    draws = draws.filter(2 * col("words") >= col("size")).select(
        *_ROW_KEY_COLUMNS, "position"
    )
    rows = (
        _with_row_key(docs, struct("*").alias("row"))
        .select(*_ROW_KEY_COLUMNS, "row")
        .dropDuplicates(_ROW_KEY_COLUMNS)
    )
    return (
        rows.join(materialize(draws, "draws"), _ROW_KEY_COLUMNS)
        .orderBy("position", *_ROW_KEY_COLUMNS)
        .select("row.*")
    )


def _with_row_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add a ``row_key`` hash to distinguish different rows with the same id."""
    return texts(docs, "source", *extra_cols).withColumn(
        "row_key", xxhash64("text", "source")
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add the schedule's cumulative ``integral`` at each knot, and the source's ``target`` in words.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that all
    earlier ones are capped gives a candidate rate of words per unit weight for the rest. The actual
    rate is the maximum of these candidates.
    """
    knots = col("schedule")
    n_steps = size(knots) - 1

    def accumulate_area(areas: Column, step: Column) -> Column:
        trapezoid_area = (get(knots, step) + get(knots, step + 1)) / 2 / n_steps
        return array_append(areas, element_at(areas, -1) + trapezoid_area)

    is_valid = (n_steps > 0) & forall(knots, lambda weight: weight.between(0, 1e300))
    validation_error = raise_error(
        "A schedule needs two or more finite weights, none negative"
    )
    integral = aggregate(sequence(lit(0), n_steps - 1), lit([0.0]), accumulate_area)
    sources = sources.withColumn("schedule", coalesce(knots, lit([0.0, 0.0])))
    sources = sources.withColumn(
        "integral", when(is_valid, integral).otherwise(validation_error)
    )
    sources = materialize(sources, "source-weights")

    weight = element_at("integral", -1)
    cap = settings.max_epochs * col("source_size")
    active_sources = sources.filter(weight > 0)
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    prefix_sums = with_exclusive_prefix_sums(
        active_sources, [cap / weight, "source"], capped=cap, spent=weight
    )
    remaining_budget = settings.budget * (total_words or 0) - col("capped")
    rate = prefix_sums.agg(
        F.max(try_divide(remaining_budget, lit(total_weight) - col("spent")))
    ).first()[0]
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * (rate or 0.0))
    )


def _invert_schedule_integral(fraction: Column) -> Column:
    """Invert ``integral`` to get the time at which `fraction` of the source's target is consumed.

    The integral is quadratic between knots. The root is computed in a form that remains valid when
    the weight is constant.
    """
    knots = col("schedule")
    integral = col("integral")
    n_steps = size(knots) - 1
    target_area = fraction * element_at(integral, -1)
    step = size(F.filter(integral, lambda area: area < target_area)) - 1
    remaining_area = (target_area - get(integral, step)) * n_steps
    start_weight = get(knots, step)
    slope = get(knots, step + 1) - get(knots, step)
    weight_at_root = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (step + 2 * remaining_area / (start_weight + weight_at_root)) / n_steps
