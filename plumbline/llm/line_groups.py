"""Group candidate lines by shared segment, and split groups that are skewed by templated text.

Lines generated from one template, such as log entries or bylines, all share the segments of its fixed text,
regardless of their edit distance. Removing text common to a whole group does not increase the distance of any
near-duplicate pair, so the remainders can be segmented and joined again. Remainders are used only for candidate
generation; verification always uses the full lines. Lines with a high edit limit are grouped by `long_lines`
instead, and their groups are not split.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.llm.batches import Blocks, map_arrow_blocks
from plumbline.llm.documents import digest
from plumbline.llm.edit_distance import EditTolerance
from plumbline.llm.long_lines import LongLineGroups
from plumbline.llm.postings import find_shared_keys
from plumbline.llm.segments import Segmentation, by_edits
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import lookup_with_key_counts
from plumbline.sources.scratch import Scratch

LINE_WEIGHT = "octet_length(line) + 2048L"
# Above this edit limit, anchors produce far fewer keys per line than probing every length and shift.
MAX_PROBED_EDITS = 4

_LINE = ("line", "place", "copies", "edits")
# `rest` is null for untrimmed lines to avoid shuffling the same text twice.
_REST = "coalesce(rest, line)"


@dataclass(frozen=True)
class LineGroups:
    """Groups distinct lines so each near-duplicate pair shares a group. Groups weighing over `capacity` are skewed."""

    tolerance: EditTolerance
    min_chars: int
    capacity: int
    scratch: Scratch

    def members(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return one row per line and `group`, and the `total` weight of each group that is still skewed.

        `lines` must be materialized, with `line`, `length`, `place`, `copies` and a unique `owner`. Each member row
        also has the line's `digest`, and the `edits`, `rest` and `template` used to build the group key. `edits` is
        null for long lines.
        """
        edit_limits = range(
            self.tolerance.base, max(self.tolerance.base, MAX_PROBED_EDITS) + 1
        )
        length_bounds = [
            max(self.min_chars, self.tolerance.shortest(edits))
            for edits in [*edit_limits, edit_limits.stop]
        ]
        # The shorter line sets a pair's edit limit, so a line just above a length bound also joins the bucket below.
        edit_buckets = ", ".join(
            f"if(length BETWEEN {lower} AND {upper - 1 + edits}, {edits}, NULL)"
            for edits, lower, upper in zip(
                edit_limits, length_bounds, length_bounds[1:]
            )
        )
        short_lines = lines.filter(f"length < {length_bounds[-1] + edit_limits[-1]}")
        short_lines = with_columns(
            short_lines, edits=f"explode(array_compact(array({edit_buckets})))"
        ).drop("length")
        members, skewed_groups = self._probed(
            self.scratch.store(
                with_columns(short_lines, owner="monotonically_increasing_id()")
            )
        )

        long_members = LongLineGroups(
            self.tolerance, length_bounds[-1], self.scratch
        ).members(lines)
        long_members = self.scratch.store(
            with_columns(long_members, digest=digest("line"))
        )
        long_members = with_columns(
            long_members,
            edits="int(NULL)",
            template="0L",
            rest="string(NULL)",
            group="explode(groups)",
        )
        skewed_groups = self.scratch.store(
            union_by_name(
                [
                    skewed_groups,
                    _group_weights(long_members).filter(f"total > {self.capacity}"),
                ]
            )
        )
        return (
            union_by_name([members, long_members.select(members.columns)]),
            skewed_groups,
        )

    def _probed(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute `members` for short lines, grouping only lines with the same `edits`."""
        members = self._meet(
            with_columns(lines, template="xxhash64(edits)", rest="string(NULL)")
        )
        member_dfs = []
        skewed_dfs = []
        while not (
            skewed_groups := self.scratch.store(
                _group_weights(members).filter(f"total > {self.capacity}")
            )
        ).isEmpty():
            split_groups, subgroup_members = self._split(
                _filter_to_groups(members, skewed_groups, "group"), skewed_groups
            )
            member_dfs.append(
                lookup_with_key_counts(members, split_groups, "group", "total")
                .filter("total IS NULL")
                .drop("total")
            )
            skewed_dfs.append(skewed_groups.join(split_groups, "group", "left_anti"))
            if split_groups.isEmpty():
                return union_by_name(member_dfs), self.scratch.store(
                    union_by_name(skewed_dfs)
                )
            members = subgroup_members
        return union_by_name([*member_dfs, members]), (
            self.scratch.store(union_by_name(skewed_dfs))
            if skewed_dfs
            else skewed_groups
        )

    def _meet(self, lines: DataFrame) -> DataFrame:
        def get_probe_keys(block: pa.RecordBatch) -> pa.ListArray:
            row_indices, keys = [], []
            for segmentation, rows, sub_block in by_edits(block):
                row_indices.append(rows)
                keys.append(
                    segmentation.probe_keys(
                        sub_block["rest"].to_pylist(), sub_block["template"].to_numpy()
                    )
                )
            return pa.concat_arrays(keys).take(np.argsort(np.concatenate(row_indices)))

        line_counts = lines.groupBy("edits").count().collect()
        expected_postings = sum(
            n_lines * len(Segmentation(edits, edits + 1).probes)
            for edits, n_lines in line_counts
        )
        shared_keys = find_shared_keys(
            select_columns(lines, "owner", "edits", "template", rest=_REST),
            get_probe_keys,
            expected_postings,
        )
        candidates = self.scratch.store(
            with_columns(lines.join(shared_keys, "owner"), digest=digest("line"))
        )
        return with_columns(candidates, group="explode(keys)").drop("keys")

    def _split(
        self, skewed_members: DataFrame, skewed_groups: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the skewed groups that were split, and the members of their subgroups.

        Groups with the same template are split together, and only if that at least halves the candidate pairs. This
        excludes groups whose lines are all near-duplicates of each other, and bounds how often a line is trimmed.
        """
        line_parts = self._around_segment(skewed_members)
        templates = self.scratch.store(
            _common_affixes(line_parts).join(skewed_groups, "group")
        )
        with_affixes = lookup_with_key_counts(
            line_parts.drop("template"), templates, "group", "total"
        )
        remainders = select_columns(
            with_affixes,
            *_LINE,
            "template",
            rest=f"concat({_strip_affixes('before')}, {_strip_affixes('after')})",
        ).distinct()
        subgroup_members = self._meet(
            self.scratch.store(
                with_columns(remainders, owner="monotonically_increasing_id()")
            )
        )

        group_costs = select_columns(
            templates, "template", "total", saved="pow(total, 2)"
        )
        subgroup_costs = select_columns(
            _group_weights(subgroup_members, "template"),
            "template",
            saved="-2 * pow(total, 2)",
        )
        net_savings = aggregate_by(
            union_by_name([group_costs, subgroup_costs]),
            "template",
            total="sum(total)",
            saved="sum(saved)",
        )
        templates_to_split = self.scratch.store(
            net_savings.filter("saved >= 0").drop("saved")
        )
        split_groups = templates.join(
            templates_to_split, "template", "left_semi"
        ).select("group", "total")
        return self.scratch.store(split_groups), _filter_to_groups(
            subgroup_members, templates_to_split, "template"
        )

    def _around_segment(self, members: DataFrame) -> DataFrame:
        """Split each member's remainder into `before`, `segment` and `after` at every match of its group key."""

        def locate_segments(blocks: Blocks) -> Blocks:
            for segmentation, _, block in chain.from_iterable(map(by_edits, blocks)):
                keys = block["group"].to_numpy()
                templates = block["template"].to_numpy()
                rows, starts, ends = segmentation.places_of(
                    keys, block["rest"].to_pylist(), templates
                )
                yield block.take(rows).append_column(
                    "start", pa.array(starts)
                ).append_column("stop", pa.array(ends))

        remainders = select_columns(members, *_LINE, "group", "template", rest=_REST)
        return select_columns(
            map_arrow_blocks(
                remainders,
                locate_segments,
                f"{remainders.schema.toDDL()}, start bigint, stop bigint",
            ),
            *_LINE,
            "group",
            "template",
            before="left(rest, int(start))",
            segment="substring(rest, int(start + 1), int(stop - start))",
            after="substring(rest, int(stop + 1))",
        )


def _group_weights(members: DataFrame, *extra_keys: str) -> DataFrame:
    return aggregate_by(members, ["group", *extra_keys], total=f"sum({LINE_WEIGHT})")


def _filter_to_groups(
    members: DataFrame, groups: DataFrame, join_key: str
) -> DataFrame:
    return (
        lookup_with_key_counts(members, groups, join_key, "total")
        .filter("total IS NOT NULL")
        .drop("total")
    )


def _common_affixes(line_parts: DataFrame) -> DataFrame:
    """Return each group's common prefix and suffix lengths for `before` and `after`, and a hash of the shared text.

    The common prefix of a set of strings is the common prefix of its lexicographic minimum and maximum.
    """
    sides = ("before", "after")
    aggregations = {}
    prefix_lengths = {}
    suffix_lengths = {}
    for side in sides:
        aggregations |= {
            f"{side}_ahead": f"array(min({side}), max({side}))",
            f"{side}_back": f"array(min(reverse({side})), max(reverse({side})))",
            f"{side}_room": f"min(length({side}))",
        }
        prefix_lengths[f"{side}_head"] = _common_prefix_length(
            f"{side}_ahead", f"{side}_room"
        )
        suffix_lengths[f"{side}_tail"] = _common_prefix_length(
            f"{side}_back", f"{side}_room - {side}_head"
        )
    groups = aggregate_by(
        line_parts,
        "group",
        outer_template="min(template)",
        segment="min(segment)",
        **aggregations,
    )
    before, after = (
        f"left({side}_ahead[0], {side}_head), right({side}_ahead[0], {side}_tail)"
        for side in sides
    )
    template_hash = f"xxhash64(outer_template, concat({before}, segment, {after}))"
    return select_columns(
        with_columns(with_columns(groups, **prefix_lengths), **suffix_lengths),
        "group",
        *prefix_lengths,
        *suffix_lengths,
        template=template_hash,
    )


def _common_prefix_length(pair: Sql, max_length: Sql) -> Sql:
    """Build SQL that binary-searches for the common prefix length of a two-string array, capped at `max_length`."""
    next_length = "known + shiftleft(1, bit)"
    prefix_matches = f"{next_length} <= {max_length} AND left({pair}[0], {next_length}) = left({pair}[1], {next_length})"
    return f"aggregate(sequence(30, 0), 0, (known, bit) -> if({prefix_matches}, {next_length}, known))"


def _strip_affixes(side: str) -> Sql:
    return f"substring({side}, {side}_head + 1, length({side}) - {side}_head - {side}_tail)"
