"""Quality rules whose thresholds adapt to each language and source.

One pass measures every text. Each signal is summed up in a quantile sketch per language and source, the quantiles
of a sketch set that group's fences, and the fences are joined back to judge each document. Long words are thus
normal where the language has long words, and symbols where the source is code. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.llm import quantiles
from plumbline.llm.documents import (
    has_word,
    split_lines,
    pack_documents,
    unpack_documents,
    split_words,
)
from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.operators.joins import lookup, lookup_with_key_counts
from plumbline.sources.scratch import Scratch, store

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP_KEYS = ("lang", "source")


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is suspect when it is high or, if `two_sided`, also when it is low.

    `least_spread` stands in for the distance between the quartiles where nearly all documents have one value,
    which would otherwise make an outlier of the slightest difference. A signal that is zero in most texts has a
    `least_tail`: its quartiles say little, so its fence is drawn in to suit the group's tail, taken as at least that.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False
    least_tail: float | None = None


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.01, least_tail=0.003),
    Signal("non_letters", "n_non_letters", "word_chars", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1, least_tail=0.03),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.08, least_tail=0.024),
)


@dataclass(frozen=True)
class QualityRules:
    """The base rule (`min_words`, `max_repeat_percent`) and how fences are set.

    A fence lies `reach` interquartile distances outside the quartile. Unlike a cut at a percentile, it rejects
    nothing from a group that is clean throughout. A group with fewer than `min_documents` distinct texts takes
    the fences of its language, and a language with fewer those of the whole corpus.

    The fence of a mostly-zero signal is drawn in to `tail_reach` times the quantile `tail_share`, but not within
    `reach` of the measured quartiles. Only texts inside the first fence count for that, so junk cannot widen it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 6.0
    min_documents: int = 50
    signals: tuple[Signal, ...] = SIGNALS
    tail_share: float = 0.98
    tail_reach: float = 4.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row: `doc_id`, the `COUNTS`, `base_failed`, `kept`, `outliers`, `lang`, `source`, `text_hash`.

    `outliers` names the signals outside their fences. A null or empty text has no words and fails the base rule.
    A null language or source is a group like any other. Repeated rows are each judged, and alike; a value on a
    fence is inside it. Other columns are ignored, and an empty table gives an empty result.
    """
    too_little = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    measured = store(with_columns(measure(docs), base_failed=too_little))
    fenced = lookup_with_key_counts(
        measured,
        compute_fences(measured.filter("NOT base_failed"), rules),
        GROUP_KEYS,
        "weight",
    )
    outside = ", ".join(
        f"if({_is_outlier(signal)}, '{signal.name}', NULL)" for signal in rules.signals
    )
    judged = with_columns(fenced, outliers=f"array_compact(array({outside}))")
    judged = with_columns(judged, kept="NOT base_failed AND size(outliers) = 0")
    return judged.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "outliers",
        *GROUP_KEYS,
        "text_hash",
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_documents` keeps, unchanged and with all their columns."""
    identity = "struct(doc_id, lang, source, text_hash)"
    rejected = select_columns(
        evaluate_quality(docs, rules).filter("NOT kept"), identity=identity
    ).distinct()
    rows = select_columns(
        pack_documents(docs, "doc_id", *GROUP_KEYS, text_hash="xxhash64(text)"),
        "doc",
        identity=identity,
    )
    return unpack_documents(lookup(rows, rejected, "identity", "left_anti"))


def measure(docs: DataFrame) -> DataFrame:
    """The counts of each whole text from which the signals are made."""
    split = select_columns(
        docs,
        "doc_id",
        *GROUP_KEYS,
        text_hash="xxhash64(text)",
        body="coalesce(text, '')",
        words=split_words("text"),
        lines=f"filter({split_lines("coalesce(text, '')")}, line -> {has_word('line')})",
    )
    # Sorting hashes is cheap and leaves few windows; sorting those by their words makes the result exact.
    window = ("words[start]", "words[start + 1]", "words[start + 2]")
    hashed = f"coalesce(shiftleft(xxhash64({', '.join(window)}), 32) + start, 0)"
    starts = "if(size(words) < 3, array(), sequence(0, size(words) - 3))"
    split = with_columns(
        split, by_hash=f"sort_array(transform({starts}, start -> {hashed}))"
    )
    suspects = f"transform({_duplicate_entries('by_hash', 'shiftright({}, 32)')}, entry -> int(entry & 2147483647))"
    spelled = (
        f"named_struct('gram', concat_ws(' ', {', '.join(window)}), 'start', start)"
    )
    split = with_columns(
        split, by_words=f"sort_array(transform({suspects}, start -> {spelled}))"
    )
    repeated = _duplicate_entries("by_words", "{}.gram")
    covered = f"transform({repeated}, entry -> sequence(entry.start, entry.start + 2))"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct(flatten({covered})))",
        "n_lines": "size(lines)",
        "n_non_letters": r"regexp_count(body, r'[^\p{L}\s\p{M}]')",
        "n_capitals": r"regexp_count(body, r'\p{Lu}')",
    }
    return select_columns(
        split,
        "doc_id",
        *GROUP_KEYS,
        "text_hash",
        **{name: f"bigint({count})" for name, count in counts.items()},
    )


def compute_fences(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """One stored row per language and source: `weight`, its distinct texts, and `fences`, a (low, high) per signal.

    Copies of a text count once, so that a flood of one page cannot become the norm of its source.
    """
    values = ", ".join(
        f"'{signal.name}', {_signal_value(signal)}" for signal in rules.signals
    )
    texts = measured.drop("doc_id").distinct()
    signals = texts.selectExpr(
        *GROUP_KEYS, f"stack({len(rules.signals)}, {values}) AS (signal, value)"
    )
    with Scratch(measured.sparkSession) as scratch:
        sketches = scratch.store(
            quantiles.build_sketches(signals, [*GROUP_KEYS, "signal"], "value")
        )
        reliable = f"if(weight >= {rules.min_documents}, fences, NULL)"
        languages = select_columns(
            _fences_from_sketches(sketches, ["lang"], rules),
            language="struct(lang)",
            of_language=reliable,
        )
        groups = lookup(
            with_columns(
                _fences_from_sketches(sketches, GROUP_KEYS, rules),
                language="struct(lang)",
            ),
            languages,
            "language",
        )
        of_corpus = _fences_from_sketches(sketches, [], rules).select("fences").scalar()
        fences = F.coalesce(F.expr(reliable), F.col("of_language"), of_corpus)
        return store(groups.select(*GROUP_KEYS, "weight", fences.alias("fences")))


def _fences_from_sketches(
    sketches: DataFrame, keys: Sequence[str], rules: QualityRules
) -> DataFrame:
    by_signal = [*keys, "signal"]
    buckets = quantiles.with_quantiles(
        quantiles.merge(sketches, by_signal), by_signal, lower=0.25, upper=0.75
    )

    def margin(least_spread: float) -> Sql:
        return f"{rules.reach}D * greatest(upper - lower, {least_spread}D)"

    margins = " ".join(
        f"WHEN '{signal.name}' THEN {margin(signal.least_spread)}"
        for signal in rules.signals
    )
    inside = buckets.filter(f"value <= upper + CASE signal {margins} END")
    inside = select_columns(
        inside, *by_signal, "bucket", "weight", "lower", "upper", texts="total"
    )
    figures = quantiles.with_quantiles(inside, by_signal, tail=rules.tail_share)

    def fence(signal: Signal) -> Sql:
        low = f"lower - {margin(signal.least_spread)}" if signal.two_sided else "0D"
        high = f"upper + {margin(signal.least_spread)}"
        if signal.least_tail is not None:
            by_tail = f"{rules.tail_reach}D * greatest(tail, {signal.least_tail}D)"
            high = f"least({high}, greatest(upper + {margin(0)}, {by_tail}))"
        own = f"FILTER (WHERE signal = '{signal.name}')"
        return f"struct(max({low}) {own} AS low, max({high}) {own} AS high) AS {signal.name}"

    return aggregate_by(
        figures,
        keys,
        weight="max(texts)",
        fences=f"struct({', '.join(map(fence, rules.signals))})",
    )


def _signal_value(signal: Signal) -> Sql:
    return f"try_divide(double({signal.count}), {signal.per})"


def _is_outlier(signal: Signal) -> Sql:
    return f"{_signal_value(signal)} NOT BETWEEN fences.{signal.name}.low AND fences.{signal.name}.high"


def _duplicate_entries(ordered: Sql, key: str) -> Sql:
    """The entries of a sorted array whose key occurs more than once. `key` is a template of one entry."""
    before, after = (
        key.format(f"get({ordered}, place {step})") for step in ("- 1", "+ 1")
    )
    return f"filter({ordered}, (entry, place) -> {key.format('entry')} IN ({before}, {after}))"
