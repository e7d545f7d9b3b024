"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are collapsed first. The distinct lines are joined on their `segments`, and lines sharing a join key
are verified with banded bit-parallel edit distance. Only keys are shuffled until the few candidate lines are known.
`line_groups` splits skewed keys, and `long_lines` limits the number of keys per long line.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.documents import (
    digest,
    has_word,
    split_lines,
    pack_documents,
    unpack_documents,
)
from plumbline.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    EditTolerance,
    character_counts,
    edit_distance_lower_bound,
    pairs_within_edits,
    parity_sketches,
)
from plumbline.llm.line_groups import LINE_WEIGHT, LineGroups
from plumbline.llm.long_lines import search_steps
from plumbline.llm.segments import by_edits
from plumbline.llm.tiles import assign_diagonal_tiles, assign_tiles, map_tiles
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import lookup, lookup_with_key_counts
from plumbline.sources.scratch import Scratch, store

MAX_EDITS = 2
# Edits allowed per 100 characters. Copies of a paragraph differ by whole words, so longer lines need a higher limit.
EDIT_PERCENT = 5
# Shorter lines are often a few edits apart without being duplicates, so they must match exactly.
MIN_NEAR_CHARS = 20

# Each part of a tile holds about 4 MB of lines, and at most about 2,000 lines.
TILE_CAPACITY = 2**22
LINES_PER_PAGE = 2**9

_DOC_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"
# Packs the document id (nulls last) and the line number into one sortable value.
_LINE_POSITION = (
    f"coalesce(cast(doc_id AS decimal(19)), {2**63}BD) * {2**31}BD + number"
)
# Sorts unique lines before duplicated ones, then by length. A single numeric key lets Spark avoid row comparisons.
_LENGTH_BUCKET = f"if(copies > 1, {2**31}L, 0L) + length"


def dedupe_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `dropped_lines` (zero-based) and the deduplicated `text` for each input row.

    Lines are split on line feeds and ordered by document id (nulls last), then line number. A line is dropped if any
    earlier line, dropped or not, is identical to it, or is a near-duplicate and both have at least `min_near_chars`
    characters. Near-duplicates are within `max_edits` edits or `edit_percent` percent of the shorter line's length
    (rounded down), whichever is greater. Lines with no words are always kept. A null text has no lines and stays
    null. Rows with the same id and text count as one document and get the same result. Other columns are ignored,
    and empty input produces an empty result.
    """
    marked = _mark_duplicate_lines(
        docs, EditTolerance(max_edits, edit_percent), min_near_chars
    )
    return select_columns(
        marked,
        "doc.doc_id",
        n_lines="if(lines IS NULL, 0L, size(lines))",
        dropped_lines="coalesce(dropped, array())",
        text="coalesce(remaining, doc.text)",
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Deduplicate as in `dedupe_lines`, preserving all columns and dropping documents that lose all their words."""
    marked = _mark_duplicate_lines(
        docs, EditTolerance(max_edits, edit_percent), min_near_chars
    )
    has_lines_left = f"size(dropped) < size(filter(lines, line -> {has_word('line')}))"
    return unpack_documents(
        marked.filter(f"dropped IS NULL OR {has_lines_left}"), "remaining"
    )


def _mark_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance, min_chars: int
) -> DataFrame:
    """Return each `doc` with its `lines` and, if it has duplicates, the `dropped` line numbers and `remaining` text."""
    if not 0 <= tolerance.base < min_chars:
        raise ValueError(
            "a line must be long enough to be cut into one more segment than edits are allowed"
        )
    numbered = docs.selectExpr(
        "doc_id", f"{_DOC_KEY} AS identity", f"{split_lines('text')} AS lines"
    )
    numbered = numbered.selectExpr(
        "doc_id", "identity", "posexplode_outer(lines) AS (number, line)"
    )
    # Fast path: the first byte usually shows that a line has a word, which avoids decoding it for the search.
    occurrences = numbered.filter(f"line >= '!' OR {has_word('line')}")
    spark = docs.sparkSession
    with Scratch(spark, quick=True) as scratch, Scratch(
        spark, LINES_PER_PAGE, quick=True
    ) as paged_scratch:
        distinct_lines = aggregate_by(
            with_columns(occurrences, place=_LINE_POSITION),
            "line",
            place="min(place)",
            copies="count(*)",
        )
        # Later steps filter on duplicate count or length, so sorting lets them skip irrelevant pages.
        sorted_lines = with_columns(
            distinct_lines, length="length(line)"
        ).sortWithinPartitions(F.expr(_LENGTH_BUCKET))
        lines = paged_scratch.store(
            with_columns(sorted_lines, owner="monotonically_increasing_id()")
        )
        exact_duplicates = select_columns(
            lines.filter("copies > 1"), "copies", keeper="place", digest=digest("line")
        )
        near_duplicates = _find_near_duplicate_lines(
            lines, tolerance, min_chars, scratch
        )
        position_to_keep = "if(bool_or(keeper IS NULL), NULL, min(keeper))"
        duplicates = scratch.store(
            aggregate_by(
                union_by_name([exact_duplicates, near_duplicates]),
                "digest",
                copies="max(copies)",
                keeper=position_to_keep,
            )
        )

        hashed_lines = select_columns(
            occurrences, "identity", "number", digest=digest("line")
        )
        hashed_lines = with_columns(
            lookup_with_key_counts(hashed_lines, duplicates, "digest", "copies"),
            doc_id="identity.doc_id",
        )
        lines_to_drop = hashed_lines.filter(
            f"copies > 0 AND (keeper IS NULL OR {_LINE_POSITION} <> keeper)"
        )
        dropped_by_doc = store(
            aggregate_by(
                lines_to_drop, "identity", dropped="sort_array(collect_set(number))"
            )
        )

    marked = with_columns(
        lookup(pack_documents(docs, identity=_DOC_KEY), dropped_by_doc, "identity"),
        lines=split_lines("doc.text"),
    )
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return with_columns(marked, remaining=rf"array_join({remaining_lines}, '\n')")


def _find_near_duplicate_lines(
    lines: DataFrame, tolerance: EditTolerance, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Return `digest` and `copies` for each distinct line with an earlier near-duplicate. Rows may repeat.

    One match is enough to resolve a line. In a large cluster of variants, nearly all lines find a match within their
    own part of the group, so only the few unmatched lines are replicated to the other parts.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles,
            ["place", "line"],
            partial(_verify_candidates, tolerance),
            "digest binary, copies bigint",
        )

    members, skewed_groups = LineGroups(
        tolerance, min_chars, TILE_CAPACITY, scratch
    ).members(lines)
    members = lookup_with_key_counts(members, skewed_groups, "group", "total")
    matches = verify_tiles(
        assign_diagonal_tiles(
            with_columns(members, settled="bigint(NULL)"), "total", TILE_CAPACITY
        )
    )
    if skewed_groups.isEmpty():
        return matches
    matches = scratch.store(matches.distinct())
    skewed_members = lookup(
        members.filter("total IS NOT NULL").drop("total"),
        select_columns(matches, "digest", settled="1L"),
        "digest",
    )
    tiles = assign_tiles(
        scratch.store(skewed_members),
        LINE_WEIGHT,
        TILE_CAPACITY,
        scratch,
        clique="settled",
    )
    return union_by_name([matches, verify_tiles(tiles)])


def _verify_candidates(
    tolerance: EditTolerance, block: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Batch-compare unresolved lines with earlier lines in their tiles, stopping at each line's first match.

    A pair is a candidate if it passes the sketch and character-count filters and, when joined on a probe key, that
    key is a segment of either line. A line trimmed in two ways may be paired with itself; these pairs are ignored.
    """
    lines = block["line"].to_pylist()
    is_indexed = np.ones(len(lines), bool)
    for segmentation, rows, sub_block in by_edits(block):
        remainders = [
            lines[row] if remainder is None else remainder
            for row, remainder in zip(rows, sub_block["rest"].to_pylist())
        ]
        index_keys = segmentation.index_keys(
            remainders, sub_block["template"].to_numpy()
        )
        is_indexed[rows] = (index_keys == sub_block["group"].to_numpy()[:, None]).any(
            axis=1
        )
    lengths = np.array([len(line) for line in lines])
    line_ids = block["digest"].dictionary_encode().indices.to_numpy()
    max_edits = tolerance.edits(lengths)
    sketches = parity_sketches(lines)
    counts = character_counts(lines)
    has_match = np.zeros(len(lines), bool)
    pending_rows = np.flatnonzero(
        block["settled"].is_null().to_numpy(zero_copy_only=False)
    )
    n_preceding = np.arange(len(lines)) - np.repeat(bounds[:-1], np.diff(bounds))
    for rows, lag in search_steps(pending_rows, n_preceding, has_match):
        earlier = rows - lag
        limits = np.minimum(max_edits[rows], max_edits[earlier])
        is_candidate = (
            np.bitwise_count(sketches[rows] ^ sketches[earlier])
            <= SKETCH_BITS_PER_EDIT * limits
        )
        is_candidate &= (is_indexed[rows] | is_indexed[earlier]) & (
            line_ids[rows] != line_ids[earlier]
        )
        is_candidate[np.flatnonzero(is_candidate)] = (
            edit_distance_lower_bound(
                counts, lengths, rows[is_candidate], earlier[is_candidate]
            )
            <= limits[is_candidate]
        )
        within_limit = pairs_within_edits(
            lines, rows[is_candidate], earlier[is_candidate], limits[is_candidate]
        )
        has_match[rows[is_candidate][within_limit]] = True
    return block.select(["digest", "copies"]).filter(has_match)
