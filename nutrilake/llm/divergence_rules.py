"""Quality rules based on character and common-word divergence from language references. Uses no Python UDFs.

A reference is a pair of histograms per language, fitted on a whole corpus. A document is compared with the nearest
reference by Jensen-Shannon distance, so it needs no language label itself. Scoring is a projection without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from nutrilake.llm.expressions import (
    let,
    split_lines,
    array_sum,
    trim_whitespace,
    split_words,
)
from nutrilake.operators.reshape import prevent_inlining

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
COMMON_WORDS = 24
# References are embedded in the query plan. A column with more frequent values than this is not a language column.
MAX_LANGUAGES = 1000

# Character classes in addition to three implicit bins: whitespace, non-uppercase letters and everything else.
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "punctuation": r".,;:'\-",
    "symbols": r"#*$%&|<>",
}
_CHARACTER_BINS = len(_CHARACTER_CLASSES) + 3


@dataclass(frozen=True)
class LanguageReference:
    """Character-class and common-word distributions for a language. The last word share covers all other words."""

    lang: str
    character_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class DivergenceLimits:
    """Maximum distances for keeping a document, and the lengths below which a histogram is too noisy to evaluate.

    The thresholds apply as given to very long texts. Shorter texts get extra tolerance for sampling noise.
    """

    character_distance: float = 0.2
    word_distance: float = 0.25
    min_characters: int = 50
    min_words: int = 30


def fit_language_references(
    docs: DataFrame, min_words: int = 1000
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_words`` words, using all rows. A null ``lang`` is 'und'.

    Each character-class share is the median over documents that contain words, which makes it robust to outliers.
    """
    texts_df = docs.select(
        coalesce("lang", lit("und")).alias("lang"),
        coalesce("text", lit("")).alias("text"),
    )
    # Round so that the exact median buffers at most 1,001 distinct values.
    median_exprs = [
        f"median(IF(n_words > 0, round(characters[{i}] / n_chars, 3), NULL))"
        for i in range(_CHARACTER_BINS)
    ]
    stats_df = (
        _with_text_stats(texts_df)
        .groupBy("lang")
        .agg(F.sum("n_words").alias("n_words"), array(*map(expr, median_exprs)))
    )
    lang_stats = (
        stats_df.filter(col("n_words") >= max(min_words, 1))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")

    top_words = _most_common_words(
        texts_df.filter(col("lang").isin([row.lang for row in lang_stats]))
    ).collect()
    references = []
    for lang, n_words, char_medians in lang_stats:
        word_counts = dict(
            sorted((row.word, row.uses) for row in top_words if row.lang == lang)
        )
        bin_counts = [*word_counts.values(), n_words - sum(word_counts.values())]
        character_shares = [share / (sum(char_medians) or 1) for share in char_medians]
        references.append(
            LanguageReference(
                lang,
                character_shares,
                list(word_counts),
                [n / n_words for n in bin_counts],
            )
        )
    return references


def apply_divergence_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Return ``doc_id``, quality metrics and rule results for each input row, including duplicates.

    ``base_failed`` flags texts with fewer than ten words, or with over 20% of their words in repeated five-word
    windows. A null text is treated as empty and fails. Other texts are ``kept`` unless they diverge too far from
    ``nearest_lang``, the closest reference with ties broken by name. Distances are null without references or words.
    """
    stats_df = _with_text_stats(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    lines = F.filter(split_lines(col("text")), lambda line: trim_whitespace(line) != "")
    metrics_df = stats_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        col("characters")[list(_CHARACTER_CLASSES).index("symbols")].alias("n_symbols"),
        let(lines, _count_duplicates).cast("bigint").alias("n_dup_lines"),
        let(col("words"), _words_in_repeated_windows)
        .cast("bigint")
        .alias("n_repeat_words"),
        "n_chars",
        let(
            struct("n_words", "n_chars", "characters"),
            lambda stats: _nearest_reference(stats, references),
        ).alias("nearest"),
    )
    # Otherwise a downstream filter on a rule result would inline every metric, with tokenisation inside the lambdas.
    metrics_df = metrics_df.select(
        prevent_inlining(struct("*")).alias("measures")
    ).select("measures.*")
    n_words = col("n_words")
    n_chars = col("n_chars")
    nearest = col("nearest")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    chars_diverge = _exceeds_divergence_limit(
        nearest["characters"], limits.character_distance, n_chars, _CHARACTER_BINS
    )
    words_diverge = _exceeds_divergence_limit(
        nearest["words"], limits.word_distance, n_words, COMMON_WORDS + 1
    )
    diverges = ((n_chars >= limits.min_characters) & chars_diverge) | (
        (n_words >= limits.min_words) & words_diverge
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~coalesce(diverges, lit(False)),
        "nearest_lang": nearest["lang"],
        "character_distance": sqrt(nearest["characters"]),
        "word_distance": sqrt(nearest["words"]),
    }
    return metrics_df.withColumns(result_cols).drop("n_chars", "nearest")


def _with_text_stats(texts_df: DataFrame) -> DataFrame:
    """Add the ``words`` array, length columns and per-class ``characters`` counts."""
    # Text is mostly whitespace and lowercase letters, so strip those before counting the other classes.
    stripped = regexp_replace("text", r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "")
    df = texts_df.withColumns(
        {
            "words": split_words(col("text")),
            "marked": stripped,
            "n_chars": length("text"),
        }
    )
    lengths = {"n_words": F.size("words"), "word_chars": length(concat_ws("", "words"))}
    class_counts = {
        name: length(regexp_replace("marked", f"[^{chars}]+", ""))
        for name, chars in _CHARACTER_CLASSES.items()
    }
    df = df.withColumns(
        {name: count.cast("bigint") for name, count in (lengths | class_counts).items()}
    )
    n_other = length("marked") - sum(col(name) for name in class_counts)
    n_whitespace = expr("n_chars - word_chars")
    n_letters = expr("word_chars - length(marked)")
    return df.withColumn(
        "characters", array(*class_counts, n_other, n_whitespace, n_letters)
    )


def _most_common_words(texts_df: DataFrame) -> DataFrame:
    words_df = texts_df.select("lang", explode(split_words(col("text"))).alias("word"))
    counts_df = (
        words_df.filter(col("word").rlike(r"^[\p{Ll}\p{Lo}\p{M}]+\z"))
        .groupBy("lang", "word")
        .count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    return (
        counts_df.withColumn("rank", rank)
        .filter(col("rank") <= COMMON_WORDS)
        .withColumnRenamed("count", "uses")
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(array_distinct(values))


def _words_in_repeated_windows(words: Column) -> Column:
    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(windows, index - 1)["hash"], get(windows, index + 1)["hash"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        windows = sort_array(
            transform(
                hashes,
                lambda value, start: struct(value.alias("hash"), start.alias("start")),
            )
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(windows, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )
    return when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_repeated_words)
    ).otherwise(0)


def _value_counts(ordered: Column) -> Column:
    """Return a map from each value in a sorted array to its count."""

    def build_count_map(ends: Column) -> Column:
        def build_entry(end: Column, index: Column) -> Column:
            return struct(ordered[end], end - coalesce(get(ends, index - 1), lit(-1)))

        return map_from_entries(transform(ends, build_entry))

    run_ends = transform(
        ordered,
        lambda value, index: when(~value.eqNullSafe(get(ordered, index + 1)), index),
    )
    return let(array_compact(run_ends), build_count_map)


def _js_divergence(counts: Column, size: Column, expected_shares: Column) -> Column:
    """Compute the Jensen-Shannon divergence in bits between counts that sum to ``size`` and the expected shares."""

    def compute_term(count: Column, expected: Column) -> Column:
        observed = count / size
        return sum(
            when(p > 0, p * log2(2 * p / (observed + expected))).otherwise(0)
            for p in (observed, expected)
        )

    return greatest(
        array_sum(zip_with(counts, expected_shares, compute_term)) / 2, lit(0.0)
    )


def _nearest_reference(
    stats: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return the closest reference's ``lang`` and the ``characters`` and ``words`` divergences from it."""
    fields = "lang: string, character_shares: array<double>, common_words: array<string>, word_shares: array<double>"
    literals = [
        struct(*map(lit, vars(ref).values())).cast(f"struct<{fields}>")
        for ref in references
    ]
    ref_array = array(*literals).cast(f"array<struct<{fields}>>")
    vocabulary = sorted({word for ref in references for word in ref.common_words})
    n_words = stats["n_words"]

    def score_reference(word_counts: Column, ref: Column) -> Column:
        def compute_word_divergence(counts: Column) -> Column:
            return _js_divergence(
                concat(counts, array(n_words - array_sum(counts))),
                n_words,
                ref["word_shares"],
            )

        common_counts = transform(
            ref["common_words"], lambda word: coalesce(word_counts[word], lit(0))
        )
        char_divergence = _js_divergence(
            stats["characters"], stats["n_chars"], ref["character_shares"]
        )
        divergences = struct(
            char_divergence.alias("characters"),
            let(common_counts, compute_word_divergence).alias("words"),
        )
        return let(
            divergences,
            lambda scores: build_sortable_score(
                scores["characters"], scores["words"], ref["lang"]
            ),
        )

    def build_sortable_score(
        char_score: Column, word_score: Column, lang: Column
    ) -> Column:
        return struct(
            char_score + word_score,
            lang.alias("lang"),
            char_score.alias("characters"),
            word_score.alias("words"),
        )

    vocab_words = sort_array(F.filter("words", lambda word: word.isin(vocabulary)))
    ref_scores = let(
        let(vocab_words, _value_counts),
        lambda counts: transform(ref_array, lambda ref: score_reference(counts, ref)),
    )
    return when(n_words > 0, array_min(ref_scores))


def _exceeds_divergence_limit(
    divergence: Column, max_distance: float, size: Column, n_bins: int
) -> Column:
    # Sampling noise alone adds about (n_bins - 1) / (8 * size * ln 2) bits of divergence; tolerate twice that.
    return divergence > max_distance**2 + try_divide(
        lit((n_bins - 1) / (4 * math.log(2))), size
    )
