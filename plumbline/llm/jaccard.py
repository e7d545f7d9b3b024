"""Exact Jaccard similarity self-join of documents over word shingles, and the resulting connected components.

1. Identical texts are deduplicated into one shingle set.
2. A shingle unique to one set contributes to no overlap. Sets made mostly of these (most sets) are pruned.
3. The remaining sets are sorted in a global order, rarest shingle first. Similar sets share a prefix shingle.
4. Each shingle's group key is the first set containing it, and a set is sent to the groups of its prefix.
   Near-duplicates map to the same few groups, so a set is shuffled a few times rather than once per prefix shingle.
5. Sets that contain nearly all of one set's shingles, and little else, are provably linked to each other. These
   cliques are counted without pairwise comparison, so a large near-duplicate cluster takes linear work.
6. `set_join` joins each tile of a group. A tile emits link counts and a spanning forest, never individual pairs.

Shingles are compared by 64-bit hash. Nothing else is approximate, and no posting list or group is truncated.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumbline.llm.batches import Blocks, map_arrow_blocks
from plumbline.llm.documents import digest, pack_documents, unpack_documents
from plumbline.llm.postings import find_shared_keys
from plumbline.llm.set_join import SkippingIndex, TokenSet
from plumbline.llm.shingles import shingle_sets
from plumbline.llm.tiles import assign_tiles, map_tiles
from plumbline.operators.components import component_roots
from plumbline.operators.dedupe import keep_first
from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.operators.joins import lookup, lookup_with_key_counts
from plumbline.sources.scratch import Scratch, store

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Each part of a tile holds about a million shingles, and at most about 2,000 sets.
TILE_CAPACITY = 2**20
_SET_WEIGHT = "size(tokens) + 512L"


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least `percent` percent (inclusive).
    `component_id` is the smallest id in the connected component, and `n_links` counts directly linked rows,
    including identical texts and duplicate rows. A text that is null or has no words has no shingles and no links.
    A null id is never the smallest unless all ids are null. Other columns are ignored, and empty input produces an
    empty result.
    """
    return select_columns(
        lookup_with_key_counts(
            select_columns(docs, "doc_id", digest=digest("text")),
            _similarity_join(docs, shingle_size, percent),
            "digest",
            "copies",
        ),
        "doc_id",
        n_shingles="coalesce(size, 0)",
        component_id="if(size > 0, component_id, doc_id)",
        n_links="coalesce(n_links, 0)",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep all unlinked rows and one row with the smallest id per component, leaving every column unchanged."""
    linked = (
        _similarity_join(docs, shingle_size, percent)
        .filter("n_links > 0")
        .select("digest", "copies", "root", "component_id")
    )
    joined = lookup_with_key_counts(
        pack_documents(docs, "doc_id", digest=digest("text")),
        linked,
        "digest",
        "copies",
    )
    representatives = keep_first(
        joined.filter("root IS NOT NULL AND doc_id <=> component_id"),
        "root",
        ["digest"],
    )
    return unpack_documents(joined.filter("root IS NULL").unionByName(representatives))


def _similarity_join(docs: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Materialize one row per distinct text: `digest`, `copies`, `size`, `n_links`, `root` and `component_id`."""
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and the similarity must be a percentage above 0"
        )

    def add_set_sizes(blocks: Blocks) -> Blocks:
        for block in blocks:
            yield block.append_column(
                "size",
                shingle_sets(block["text"], shingle_size)
                .value_lengths()
                .cast(pa.int64()),
            )

    with Scratch(docs.sparkSession) as scratch:
        distinct_texts = aggregate_by(
            docs.filter("text IS NOT NULL"),
            "text",
            first_id="min(doc_id)",
            copies="count(*)",
        )
        distinct_texts = with_columns(
            distinct_texts, digest=digest("text"), owner="monotonically_increasing_id()"
        )
        texts = scratch.store(
            map_arrow_blocks(
                distinct_texts,
                add_set_sizes,
                f"{distinct_texts.schema.toDDL()}, size bigint",
            )
        )
        sets = texts.drop("text")

        n_postings = aggregate_by(sets, postings="coalesce(sum(size), 0)").first()[0]
        shared_shingles = find_shared_keys(
            texts.select("owner", "text"),
            lambda block: shingle_sets(block["text"], shingle_size),
            n_postings,
        )
        candidates = shared_shingles.join(
            sets.select("owner", "size", "copies"), "owner"
        )
        candidates = scratch.store(
            candidates.filter(f"100L * size(keys) >= {percent} * size")
        )

        ordered = _apply_global_token_order(candidates, percent, scratch)
        members = with_columns(ordered, group="explode(array_distinct(groups))")
        members = with_columns(
            members, owned="transform(groups, named -> named = group)"
        ).drop("groups")
        tiles = assign_tiles(members, _SET_WEIGHT, TILE_CAPACITY, scratch, "clique")
        schema = "owner bigint, joined_to bigint, links bigint"
        tile_links = map_tiles(
            tiles, ["part", "likeness"], partial(_join_tiles, percent=percent), schema
        )
        all_links = scratch.store(
            tile_links.unionByName(_count_clique_links(ordered, scratch))
        )

        roots = component_roots(all_links.select("owner", "joined_to")).toDF(
            "owner", "root"
        )
        sets = sets.join(
            aggregate_by(all_links, "owner", links="sum(links)"), "owner", "left"
        ).join(roots, "owner", "left")
        n_links = "if(size > 0, coalesce(links, 0) + copies - 1, 0)"
        sets = with_columns(sets, root="coalesce(root, owner)", n_links=n_links)
        labeled = lookup(
            sets, aggregate_by(sets, "root", component_id="min(first_id)"), "root"
        )
        return store(
            labeled.select(
                "digest", "copies", "size", "n_links", "root", "component_id"
            )
        )


def _apply_global_token_order(
    sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Materialize each set with its sorted `tokens`, the `groups` of its prefix tokens, and its `clique`.

    A core is the set of all tokens that map to one group. Two sets containing a and b tokens of a core of size c
    share at least a + b - c tokens. A set joins the core's clique if it meets its half of the required overlap under
    that bound. Any other set forms a singleton clique with a negative id.
    """
    postings = select_columns(sets, "owner", "size", "copies", token="explode(keys)")
    token_stats = aggregate_by(
        postings, "token", holders="count(*)", first_holder="min(owner)"
    )
    token_stats = scratch.store(token_stats.filter("holders > 1"))
    shared_postings = lookup_with_key_counts(
        postings, token_stats, "token", "holders"
    ).filter("holders > 1")
    entries = "sort_array(collect_list(struct(holders, token, first_holder)))"
    ordered = aggregate_by(
        shared_postings, ["owner", "size", "copies"], entries=entries
    )
    prefix_length = f"int(size(entries) - ({percent} * size + 99) DIV 100 + 1)"
    with_prefixes = select_columns(
        with_columns(
            ordered.filter(f"{prefix_length} > 0"),
            core="entries[int(size(entries) DIV 2)].first_holder",
        ),
        "owner",
        "size",
        "copies",
        "core",
        held="size(filter(entries.first_holder, named -> named = core))",
        tokens="entries.token",
        groups=f"slice(entries.first_holder, 1, {prefix_length})",
        # Similar sets tend to share a MinHash value, so sorting by it makes them adjacent.
        likeness="array_min(entries.token)",
    )
    cores = aggregate_by(
        with_columns(token_stats, core="first_holder"),
        "core",
        core_size="count(*)",
        holders="max(holders)",
    )
    with_core_sizes = lookup_with_key_counts(
        with_prefixes, scratch.store(cores), "core", "holders"
    )
    clique = f"if({100 + percent} * (2L * held - core_size) >= {2 * percent} * size, core, -1 - owner)"
    return scratch.store(
        with_columns(with_core_sizes, clique=clique).drop(
            "core", "held", "core_size", "holders"
        )
    )


def _count_clique_links(sets: DataFrame, scratch: Scratch) -> DataFrame:
    members = sets.filter("clique >= 0").select("owner", "copies", "clique")
    cliques = scratch.store(
        aggregate_by(members, "clique", joined_to="min(owner)", rows="sum(copies)")
    )
    return select_columns(
        lookup_with_key_counts(members, cliques, "clique", "rows"),
        "owner",
        "joined_to",
        links="rows - copies",
    )


def _join_tiles(
    block: pa.RecordBatch, bounds: np.ndarray, percent: int
) -> pa.RecordBatch:
    """Return the linked row count and tile-local component representative of each set linked to another clique."""
    set_ids, copies, cliques, parts = (
        block[name].to_numpy() for name in ("owner", "copies", "clique", "part")
    )
    low_parts = block["low_part"].to_numpy()
    high_parts = block["high_part"].to_numpy()
    link_counts = np.zeros(len(block), np.int64)
    labels = set_ids.copy()
    for start, end in zip(bounds, bounds[1:]):
        is_diagonal = low_parts[start] == high_parts[start]
        index_end = start + np.count_nonzero(parts[start:end] == low_parts[start])
        probe_start = start if is_diagonal else index_end
        if (
            index_end == start
            or probe_start == end
            or (cliques[start:end] == cliques[start]).all()
        ):
            continue
        sets, n_tokens = _token_sets(block[start:end])
        index = SkippingIndex(sets[: index_end - start], n_tokens, percent)
        tile_labels = labels[start:end]
        for row, matches in enumerate(
            index.partners(sets[probe_start - start :]), probe_start
        ):
            matches = (
                start
                + matches[
                    (matches < row - start) & (cliques[start + matches] != cliques[row])
                ]
            )
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            if (labels[matches] != labels[row]).any():
                labels_to_merge = np.unique(np.append(labels[matches], labels[row]))
                tile_labels[np.isin(tile_labels, labels_to_merge)] = labels_to_merge[0]
    return pa.record_batch(
        {"owner": set_ids, "joined_to": labels, "links": link_counts}
    ).filter(link_counts > 0)


def _token_sets(tile: pa.RecordBatch) -> tuple[list[TokenSet], int]:
    """Return the tile's sets with tokens dictionary-encoded from 0, and the number of distinct tokens."""
    encoded = pc.dictionary_encode(tile["tokens"].flatten())
    tokens = np.split(
        encoded.indices.to_numpy().astype(np.int64),
        np.cumsum(tile["tokens"].value_lengths()),
    )
    owned_masks = np.split(
        tile["owned"].flatten().to_numpy(zero_copy_only=False),
        np.cumsum(tile["owned"].value_lengths()),
    )
    return list(map(TokenSet, tile["size"].to_pylist(), tokens, owned_masks)), len(
        encoded.dictionary
    )
