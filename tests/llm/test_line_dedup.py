"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import line_dedup, long_lines
from plumbline.llm.anchors import (
    HOT_KEY_POSTINGS,
    Anchors,
    sharing_a_segment,
    without_hot_anchors,
)
from plumbline.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    EditTolerance,
    character_counts,
    edit_distance_lower_bound,
    pairs_within_edits,
    parity_sketches,
    within_edits,
)
from plumbline.llm.line_dedup import dedupe_lines, drop_duplicate_lines
from plumbline.llm.segments import Segmentation
from plumbline.operators import joins
from plumbline.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    edit_distance,
    random_text,
    mutate_words,
    row_counts,
    split_words,
)
from tests.support.compare import collect_by_key
from tests.support.settings import CLUSTER_LIKE_CONF, configured


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(left, right, limit):
    distance = edit_distance(left, right)
    assert within_edits(left, right, limit) == (distance <= limit)
    assert (
        np.bitwise_count(np.bitwise_xor(*parity_sketches([left, right])))
        <= SKETCH_BITS_PER_EDIT * distance
    )


def add_typos(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.choice([0, len(line) - 1, *rng.choices(range(len(line)), k=4)])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", range(5))
def test_probe_keys_match_near_duplicates_of_equal_or_shorter_length(max_edits):
    rng = random.Random(max_edits)
    segmentation = Segmentation(max_edits, max_edits + 1)
    lines = [random_text(rng, rng.randint(3, 6)) for _ in range(3000)]
    shorter, longer = zip(
        *(sorted([line, add_typos(rng, line, max_edits)], key=len) for line in lines)
    )
    index_keys = segmentation.index_keys(shorter).tolist()
    probe_keys = segmentation.probe_keys(longer).to_pylist()
    assert not any(
        set(keys).isdisjoint(probes) for keys, probes in zip(index_keys, probe_keys)
    )
    assert (
        sum(
            not set(keys).isdisjoint(probes)
            for keys, probes in zip(index_keys, probe_keys[1:])
        )
        < 10
    )


def brute_force_dedup(rows, max_edits, min_chars):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for line_number, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(line, (doc_id, line_number))
    eligible_lines = [
        line for line in first_seen if len(line) >= min_chars and split_words(line)
    ]
    near_duplicates = {
        line
        for index, line in enumerate(eligible_lines)
        if any(
            abs(len(line) - len(earlier)) <= max_edits >= edit_distance(line, earlier)
            for earlier in eligible_lines[:index]
        )
    }
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        dropped = tuple(
            n
            for n, line in enumerate(lines)
            if split_words(line)
            and (line in near_duplicates or first_seen[line] != (doc_id, n))
        )
        yield doc_id, len(lines), dropped, text and "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "capacity"),
    [(2, 20, line_dedup.TILE_CAPACITY), (3, 4, 10_000)],
)
def test_line_dedup_matches_brute_force(
    spark, monkeypatch, max_edits, min_chars, capacity
):
    monkeypatch.setattr(line_dedup, "TILE_CAPACITY", capacity)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    rng = random.Random(max_edits)
    base_lines = [random_text(rng, rng.randint(2, 6)) for _ in range(25)] + [
        "ab" * 12,
        "Accept all cookies now",
    ] * 5
    lines = [
        add_typos(rng, rng.choice(base_lines), rng.randint(0, 5)) for _ in range(400)
    ] + ["", " " * 30] * 10
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(150)]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts], start=-20))
    rows += [rows[10], (None, f"{texts[0]}\nfound nowhere else"), (2**63 - 1, texts[1])]
    with configured(spark, CLUSTER_LIKE_CONF):
        actual = row_counts(
            dedupe_lines(make_documents(spark, rows), max_edits, min_chars)
        )
    assert actual == Counter(brute_force_dedup(rows, max_edits, min_chars))


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("ab\x00", max_size=7), st.text("ab\x00", max_size=7), st.integers(0, 3))
def test_removing_shared_segment_keeps_short_strings_within_edit_limit(
    left, right, max_edits
):
    if edit_distance(left, right) > max_edits:
        return
    segmentation = Segmentation(max_edits, max_edits + 1)
    pair = sorted([left, right], key=len)

    def compute_remainder_distances(key):
        remainders = [], []
        for row, start, end in zip(*segmentation.places_of(np.full(2, key), pair, 5)):
            remainders[row].append(pair[row][:start] + pair[row][end:])
        return [
            edit_distance(shorter, longer)
            for shorter in remainders[0]
            for longer in remainders[1]
        ]

    assert (
        min(
            distance
            for key in segmentation.index_keys(pair, 5)[0]
            for distance in compute_remainder_distances(key)
        )
        <= max_edits
    )


COOKIE_NOTICE = "This made-up site uses cookies, as its policy explains"


def test_templated_line_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_CAPACITY", 30_000)
    rng = random.Random(3)

    def random_field(max_length):
        return "".join(rng.choices("0123é😀", k=rng.randint(0, max_length)))

    templates = [
        "{}" + COOKIE_NOTICE[:22] + "{}",
        COOKIE_NOTICE[-20:] + " {}{}",
        "{}" + "0" * 20 + "{}",
    ]
    lines = [
        add_typos(
            rng, template.format(random_field(3), random_field(5)), rng.random() < 0.03
        )
        for template in templates * 130
    ]
    rows = list(enumerate(lines))
    assert row_counts(dedupe_lines(make_documents(spark, rows))) == Counter(
        brute_force_dedup(rows, 2, 20)
    )


@pytest.mark.parametrize("are_near", [False, True])
def test_hot_segment_avoids_all_pairs_comparison(spark, monkeypatch, are_near):
    monkeypatch.setattr(line_dedup, "TILE_CAPACITY", 200_000)
    tile_row_counts = []
    original_map_tiles = line_dedup.map_tiles

    def spy_map_tiles(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(line_dedup, "map_tiles", spy_map_tiles)
    rng = random.Random(4)
    variants = [
        COOKIE_NOTICE[: n % 50] + chr(0x4E00 + n) + COOKIE_NOTICE[n % 50 + 1 :]
        for n in range(4000)
    ]
    lines = (
        variants
        if are_near
        else [f"{COOKIE_NOTICE} {random_text(rng, 1, (15, 15))}" for _ in variants]
    )
    assert drop_duplicate_lines(make_documents(spark, enumerate(lines))).count() == (
        1 if are_near else len(lines)
    )
    # Pairing all parts of the group would replicate each line about 300 times.
    assert sum(tile_row_counts) < 25 * len(lines)


def test_drops_paragraphs_with_one_or_two_words_replaced(spark):
    rng = random.Random(8)
    originals = [
        random_text(rng, num_words, (5, 5)) for num_words in (20, 40, 150, 600)
    ]
    one_word_replaced = [f"{line[:54]}OTHER{line[59:]}" for line in originals]
    two_words_replaced = [f"FIRST{line[5:-5]}FINAL" for line in originals]
    docs_df = make_documents(
        spark,
        enumerate(map("\n".join, [originals, one_word_replaced, two_words_replaced])),
    )
    assert row_counts(dedupe_lines(docs_df), "doc_id", "dropped_lines") == Counter(
        [(0, ()), (1, (0, 1, 2, 3)), (2, (1, 2, 3))]
    )


def test_vectorized_banded_edit_distance_matches_full_matrix():
    rng = random.Random(9)
    left_lines = [
        "".join(rng.choices("ab😀 ", k=rng.randint(0, 130))) for _ in range(300)
    ]
    right_lines = [
        (
            add_typos(rng, left, len(left) // 3)
            if rng.random() < 0.5
            else rng.choice(left_lines)
        )
        for left in left_lines
    ]
    lines = left_lines + right_lines
    indices = np.arange(len(left_lines))
    distances = np.array(list(map(edit_distance, left_lines, right_lines)))
    for limits in (
        distances,
        np.maximum(distances - 1, 0),
        np.full(len(indices), 62),
        indices % 70,
    ):
        assert (
            pairs_within_edits(lines, indices, indices + len(left_lines), limits)
            == (distances <= limits)
        ).all()
    lengths = np.array([len(line) for line in lines])
    assert (
        edit_distance_lower_bound(
            character_counts(lines), lengths, indices, indices + len(left_lines)
        )
        <= distances
    ).all()


@pytest.mark.parametrize("percent", [1, 5, 12, 50])
def test_long_lines_share_an_anchor_regardless_of_edit_positions(percent):
    rng = random.Random(percent)
    tolerance = EditTolerance(2, percent)
    anchors = long_lines.Anchors(tolerance, tolerance.shortest(5))
    pairs = []
    for length in range(anchors.bounds[0], anchors.bounds[0] + 1500):
        line = random_text(rng, length // 3)[:length]
        num_edits = length * percent // 100
        # Inject either one edit in every segment but one, or a run of consecutive edits.
        stride = rng.choice([1, length // (num_edits + 1), length // (num_edits + 1)])
        mutated = list(line)
        edit_templates = rng.choice([[""], ["é"], ["é{}"], ["", "é", "é{}"]])
        for index in rng.sample(range(num_edits + 1), num_edits):
            mutated[index * stride + stride // 2] = rng.choice(edit_templates).format(
                line[index * stride + stride // 2]
            )
        if tolerance.edits(len("".join(mutated))) >= num_edits:
            pairs.append((line, "".join(mutated)))
    left_keys, right_keys = (
        anchors.keys(list(side), range(30)).to_pylist() for side in zip(*pairs)
    )
    assert not any(
        set(left).isdisjoint(right) for left, right in zip(left_keys, right_keys)
    )


def groups_by_line(anchors, *partitions):
    """Return the candidate groups of each line, simulating one task per partition of lines."""
    task_outputs, groups = [], []
    for lines in partitions:
        keys = anchors.keys(lines, range(30), marked=True)
        owners = keys.value_parent_indices().to_numpy() + len(groups)
        task_outputs.append(
            without_hot_anchors(
                np.stack([keys.flatten().to_numpy(), owners]).view(np.uint64)
            )
        )
        groups += [set() for _ in lines]
    pending_postings, resolved_postings = map(np.hstack, zip(*task_outputs))
    for group, owner in np.hstack(
        [sharing_a_segment(pending_postings), resolved_postings]
    ).T.tolist():
        groups[owner].add(group)
    return groups


def test_lines_sharing_less_than_a_segment_are_rarely_grouped():
    rng = random.Random(11)
    anchors = Anchors(EditTolerance(2, 5), 100)
    phrases = [random_text(rng, 1, (16, 16)) for _ in range(500)]
    lines = [
        random_text(rng, 1, (150, 150)) + phrase + random_text(rng, 1, (200, 200))
        for phrase in phrases * 4
    ]
    key_sets = [
        set(line_keys) for line_keys in anchors.keys(lines, range(30)).to_pylist()
    ]
    key_counts = Counter(key for line_keys in key_sets for key in line_keys)
    num_sharing_anchor = sum(
        any(key_counts[key] > 1 for key in line_keys) for line_keys in key_sets
    )
    assert num_sharing_anchor > 400
    assert sum(map(bool, groups_by_line(anchors, lines))) < num_sharing_anchor / 20


@pytest.mark.parametrize("percent", [1, 5, 8, 12, 50])
def test_lines_with_one_intact_segment_share_a_group(percent):
    rng = random.Random(percent)
    tolerance = EditTolerance(2, percent)
    anchors = Anchors(tolerance, tolerance.shortest(5))
    left_lines = []
    right_lines = []
    for length in range(anchors.bounds[0], anchors.bounds[0] + 1000):
        lower_bound = max(bound for bound in anchors.bounds if bound <= length)
        width = 100 * lower_bound // (percent * lower_bound + 100)
        num_edits = length * percent // 100
        # Inject an edit in every segment but one, without shortening the line.
        mutated = list(line := random_text(rng, length // 3)[:length])
        for segment in rng.sample(range(num_edits + 1), num_edits):
            pos = segment * width + rng.randrange(width)
            mutated[pos] = rng.choice(["é", "😀{}"]).format(line[pos])
        left_lines.append(line)
        right_lines.append("".join(mutated))
    groups = groups_by_line(anchors, left_lines, right_lines)
    assert not any(
        left.isdisjoint(right) for left, right in zip(groups, groups[len(left_lines) :])
    )


def test_duplicates_share_groups_when_anchors_are_hot_in_one_partition():
    line = random_text(random.Random(12), 60)
    hot_groups, *_, cold_groups = groups_by_line(
        Anchors(EditTolerance(2, 5), 100), [line] * (HOT_KEY_POSTINGS + 1), [line]
    )
    assert cold_groups == hot_groups != set()


@pytest.mark.parametrize("crowded", [False, True])
def test_dedup_matches_brute_force_across_line_lengths(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(line_dedup, "TILE_CAPACITY", 40_000)
        for name, value in {
            "POSTINGS_PER_TURN": 10_000,
            "KEY_CAPACITY": 12,
            "COUNT_EVERY": 2,
        }.items():
            monkeypatch.setattr(long_lines, name, value)
    rng = random.Random(10)
    base_lines = [
        random_text(rng, 400)[:length]
        for length in (40, 59, 61, 79, 81, 98, 100, 102, 125, 158, 250, 620, 1400)
    ]
    # Generate variants with typos and replaced words, both within and beyond the edit tolerance.
    lines = [
        add_typos(rng, base, rng.randint(0, len(base) // 11))
        for base in base_lines * 15
    ]
    lines += [
        mutate_words(rng, base, rng.randint(1, 2 + len(base) // 80))
        for base in base_lines * 10
    ]
    rng.shuffle(lines)
    expected_ids = [
        (index,)
        for index, line in enumerate(lines)
        if not any(
            within_edits(line, earlier, max(2, min(len(line), len(earlier)) // 20))
            for earlier in lines[:index]
        )
    ]
    assert row_counts(
        drop_duplicate_lines(make_documents(spark, enumerate(lines))), "doc_id"
    ) == Counter(expected_ids)


def test_rewrites_text_and_drops_emptied_documents(spark):
    rng = random.Random(7)
    long_line = random_text(rng, 20_000)
    many_lines = "\n".join(map(str, range(20_000)))
    rows = [
        (1, f"{long_line}\nYes."),
        (2, f"No.\nx{long_line[:-1]}"),
        (3, f"xyz{long_line}"),
        (4, f"\n{long_line}\n"),
        (5, None),
        (6, ""),
        (7, f"{many_lines}\n{many_lines}"),
    ]
    docs_df = make_documents(spark, rows)
    strict_df = drop_duplicate_lines(docs_df, edit_percent=0)
    default_df = drop_duplicate_lines(docs_df)
    assert collect_by_key(strict_df, "doc_id", "text") == {
        1: rows[0][1],
        2: "No.",
        3: rows[2][1],
        5: None,
        6: "",
        7: many_lines,
    }
    assert collect_by_key(default_df, "doc_id", "text") == {
        1: rows[0][1],
        2: "No.",
        5: None,
        6: "",
        7: many_lines,
    }
    assert_columns_unchanged(default_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents(spark, [])).isEmpty()


def test_wide_bands_are_vectorized_without_scalar_fallback(monkeypatch):
    rng = random.Random(13)
    left_lines = [random_text(rng, 400)[: rng.randint(5, 700)] for _ in range(24)]
    # Generate variants with enough typos that their bands exercise every lane width.
    right_lines = [
        add_typos(rng, left, rng.randint(0, len(left) * 3 // 4)) for left in left_lines
    ]
    indices = np.arange(len(left_lines))
    distances = np.array(list(map(edit_distance, left_lines, right_lines)))
    monkeypatch.setattr(
        "plumbline.llm.edit_distance.within_edits",
        lambda *_: pytest.fail("decided one by one"),
    )
    for limits in (
        distances,
        np.maximum(distances - 1, 0),
        *(np.full(len(indices), n) for n in (6, 7, 126, 127, 510)),
    ):
        assert (
            pairs_within_edits(
                left_lines + right_lines, indices, indices + len(left_lines), limits
            )
            == (distances <= limits)
        ).all()


def make_near_duplicate_paragraphs(num_clusters, cluster_size):
    """Return synthetic paragraphs, each followed by near-duplicates with a few words changed."""
    rng = random.Random(12)
    base_lines = [random_text(rng, 400)[:1500] for _ in range(num_clusters)]
    return [
        mutate_words(rng, base, 2) if index else base
        for base in base_lines
        for index in range(cluster_size)
    ]


def test_near_duplicate_cluster_is_verified_in_one_group(spark, monkeypatch):
    tile_row_counts = []
    original_map_tiles = line_dedup.map_tiles

    def spy_map_tiles(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(line_dedup, "map_tiles", spy_map_tiles)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    lines = make_near_duplicate_paragraphs(10, 8)
    retained_ids = row_counts(
        drop_duplicate_lines(make_documents(spark, enumerate(lines))), "doc_id"
    )
    assert retained_ids == Counter((doc_id,) for doc_id in range(0, len(lines), 8))
    assert tile_row_counts == [len(set(lines))]


def test_does_not_materialize_one_row_per_shared_segment(spark, monkeypatch):
    stored_row_counts = []
    original_store = Scratch.store

    def spy_store(scratch, df):
        stored_row_counts.append((stored_df := original_store(scratch, df)).count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", spy_store)
    lines = make_near_duplicate_paragraphs(50, 2)
    assert drop_duplicate_lines(make_documents(spark, enumerate(lines))).count() == 50
    assert max(stored_row_counts) <= len(lines)
