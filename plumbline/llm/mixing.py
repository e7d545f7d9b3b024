"""Mixing sources to target weights, to the word.

A source's budget is spent in whole epochs over all its documents, and what is left on a random part of them: the
documents are sorted by a hash, and a running total of their words shows where the budget ends. All that the
documents then need is one cut per source, so the texts are never sorted. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.llm.documents import (
    first_words,
    pack_documents,
    unpack_documents,
    word_count,
)
from plumbline.llm.prefix_sums import add_prefix_sums
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    create_literal_df,
    aggregate_by,
)
from plumbline.operators.joins import lookup_with_key_counts
from plumbline.operators.ranking import add_row_numbers
from plumbline.sources.scratch import Scratch, store


@dataclass(frozen=True)
class MixConfig:
    """What the mix should hold.

    `weights` maps sources to weights, where an unlisted source weighs nothing, or is a sequence that is dealt out
    again and again to the sources in order of name, null last. Sources share `volume` times the words of the corpus
    by weight. None gives more than `max_epochs` times its own words; the others make up for it as far as they can.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per input row: `doc_id`, `size`, `source_size`, `target`, `taken` and `source`, all sizes in words.

    `taken` counts repeats, and adds up per source to the target rounded to a word. The document at the cut is
    taken in part. Repeated rows share their fate; if the cut falls on them, each takes an equal number of words,
    rounded down. A null text has size 0, and a null source is a source. Other columns are ignored, an empty table
    gives an empty result, and the result does not depend on the order or partitioning of the rows.
    """
    sized = store(select_columns(docs, "doc_id", "source", **_sampling_columns(recipe)))
    planned = _apply_cutoffs(sized, _compute_cutoffs(sized, recipe))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix that `plan_mix` describes, with the columns of `docs`: a row for each time that a document is taken.

    The document at a source's cut ends after its last word within the budget. Documents without words are left out.
    """
    measures = _sampling_columns(recipe)
    cuts = _compute_cutoffs(select_columns(docs, "source", **measures), recipe)
    planned = _apply_cutoffs(pack_documents(docs, "source", **measures), cuts)
    copies = planned.selectExpr(
        "doc",
        "size",
        "explode(if(taken > 0, sequence(taken, 1, -size), NULL)) AS words_left",
    )
    return unpack_documents(
        copies, f"if(words_left < size, {first_words('doc.text', 'words_left')}, NULL)"
    )


def _sampling_columns(recipe: MixConfig) -> dict[str, Sql]:
    return {
        "size": word_count("text"),
        "lot": f"xxhash64({recipe.seed}L, doc_id, text)",
    }


def _compute_cutoffs(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """One stored row per source with its target, whole `epochs`, and `cut`: the lot at which its last epoch ends."""
    with Scratch(sized.sparkSession) as scratch:
        lots = scratch.store(
            aggregate_by(sized, ["source", "lot"], size="sum(size)", copies="count(*)")
        )
        sources = scratch.store(
            aggregate_by(
                lots, "source", source_size="sum(size)", documents="sum(copies)"
            )
        )
        targets = _allocate_targets(
            _assign_weights(sources, recipe.weights), recipe, scratch
        )
        budget = "bigint(round(target))"
        epoch = "greatest(source_size, 1)"
        budgets = scratch.store(
            with_columns(
                targets, epochs=f"{budget} DIV {epoch}", rest=f"{budget} % {epoch}"
            )
        )

        running = add_prefix_sums(lots, ["source"], ["lot"], scratch, before="size")
        running = lookup_with_key_counts(running, budgets, "source", "documents")
        at_cut = running.filter("before < rest AND rest <= before + size")
        cuts = select_columns(
            at_cut,
            named="struct(source)",
            cut="struct(lot, size, rest - before AS words)",
        )
        return store(
            with_columns(budgets, named="struct(source)")
            .join(cuts, "named", "left")
            .drop("named", "rest")
        )


def _apply_cutoffs(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    share_of_cut = "(cast(size AS decimal(19)) * cut.words) DIV cut.size"
    last_epoch = f"CASE WHEN lot < cut.lot THEN size WHEN lot = cut.lot THEN {share_of_cut} ELSE 0 END"
    return with_columns(
        lookup_with_key_counts(sized, cuts, "source", "documents"),
        taken=f"epochs * size + {last_epoch}",
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        listed = create_literal_df(
            sources.sparkSession, weights.items(), "listed string, weight double"
        )
        joined = sources.join(listed, F.expr("source <=> listed"), "left")
        return select_columns(joined, *sources.columns, weight="coalesce(weight, 0D)")
    numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
    dealt = f"array({', '.join(f'{weight}D' for weight in weights)})[int((place - 1) % {len(weights)})]"
    return select_columns(numbered, *sources.columns, weight=dealt)


def _allocate_targets(
    sources: DataFrame, recipe: MixConfig, scratch: Scratch
) -> DataFrame:
    """Add `target` by water filling: each source gets one common level times its weight, or its cap if that is less.

    Sources reach their caps in the order of size over weight. Supposing that just those before a source are capped
    gives a level that is never too high and for one of them right, so the highest of these levels is the one.
    """
    weighted = with_columns(
        sources.filter("weight > 0"), fills_at="source_size / weight"
    )
    filling = add_prefix_sums(
        weighted,
        [],
        ["fills_at", "source"],
        scratch,
        capped="source_size",
        spent="weight",
    )
    words, weight = aggregate_by(
        sources,
        words="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    ).first()
    level = f"max(try_divide({words * recipe.volume}D - {recipe.max_epochs} * capped, {weight}D - spent))"
    leveled = sources.withColumn(
        "level", aggregate_by(filling, level=f"coalesce({level}, 0D)").scalar()
    )
    target = f"least(level * weight, double({recipe.max_epochs} * source_size))"
    return select_columns(leveled, "source", "source_size", "documents", target=target)
