"""Quality rules whose cutoffs follow each language and source.

Fixed cutoffs drop a source written in its own style: tables have many
bars, code has many symbols. Here each (language, source) group gets its
own cutoffs from KLL quantile sketches of the measures of its documents: a
document fails when a measure lies beyond the group's upper quartile by more
than ``spread`` times the distance between median and upper quartile, and by
more than a small margin. The sketches are built partially on every task and
merged, so a group holding a third of all rows costs one small sketch per
task. Groups with fewer than ``min_group`` documents use the cutoffs of all
documents together, which come from merging the groups' sketches.

Defined results: a NULL or empty text has no words and fails the base rules;
a NULL language or source is a group of its own; repeated documents count as
often as they occur; columns of the input named like a result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hmis_analytics.llm.expressions import SPACES, let, total, words_of
from hmis_analytics.session import new_run_dir

#: Measures that get adaptive cutoffs, with the least excess over the upper quartile that counts.
MARGINS = {"symbol_share": 0.05, "dup_line_share": 0.2, "repeat_share": 0.3}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the text.

    Window hashes are sorted with their position in the low bits, so equal
    windows become neighbours without comparing all pairs.
    """

    def covered(hashes: Column) -> Column:
        n = F.size(hashes)
        bits = F.length(F.bin(n.cast("long"))).cast("int")
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        packed = F.sort_array(
            F.transform(
                F.slice(hashes, F.lit(1), n - 2),
                lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
                .bitwiseAND(F.bitwise_not(low))
                .bitwiseOR(i.cast("long")),
            )
        )

        def same(x: Column, y: Column) -> Column:
            return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0, F.lit(False))

        def positions(sorted_windows: Column) -> Column:
            repeated = F.filter(
                sorted_windows,
                lambda x, k: same(x, F.get(sorted_windows, k - 1)) | same(x, F.get(sorted_windows, k + 1)),
            )
            return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))

        def cover(starts: Column) -> Column:
            return total(
                F.transform(
                    starts,
                    lambda p, k: F.when(k == 0, F.lit(3).cast("long")).otherwise(
                        F.least(F.lit(3).cast("long"), p - F.get(starts, k - 1))
                    ),
                )
            )

        return F.when(n < 4, F.lit(0).cast("long")).otherwise(let(let(packed, positions), cover))

    return let(F.transform(words, lambda w: F.xxhash64(w)), covered)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts the rules are made of: words, their characters, symbols, repeated lines and words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )
    return (
        docs.withColumn("_counts", counts)
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", _repeated_lines(text))
        .withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
        .drop("_counts")
    )


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
    }


def cutoffs(measured: DataFrame, spread: float = 6.0, min_group: int = 100) -> DataFrame:
    """One row per (lang, source): the largest accepted value of each measure."""

    def fence(sketch: Column, name: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return upper + F.greatest(F.lit(MARGINS[name]), F.lit(spread) * (upper - middle))

    passing = measured.where(~F.col("base_failed"))
    groups = passing.groupBy("lang", "source").agg(
        F.count("*").alias("_n"), *(F.kll_sketch_agg_double(share).alias(name) for name, share in _shares().items())
    )
    everything = groups.agg(*(F.kll_merge_agg_double(name).alias(f"_all_{name}") for name in MARGINS))
    return groups.crossJoin(everything).select(
        "lang",
        "source",
        *(
            F.when(F.col("_n") >= min_group, fence(F.col(name), name))
            .otherwise(fence(F.col(f"_all_{name}"), name))
            .alias(f"max_{name}")
            for name in MARGINS
        ),
    )


def judge(measured: DataFrame, spread: float = 6.0, min_group: int = 100, min_words: int = 50) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: fewer than ``min_words`` words, or more than half of the
    words in repeated three-word windows. ``kept``: the base rules hold and
    no measure exceeds the cutoff of the document's language and source.
    The measures are read three times, so they should be stored first.
    """
    measured = measured.withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    limits = cutoffs(measured, spread, min_group).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"max_{name}" for name in MARGINS)
    )
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for name, share in _shares().items():
        within = within & (share <= F.col(f"max_{name}"))
    return (
        measured.join(limits, same_group, "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .drop("_lang", "_source", *(f"max_{name}" for name in MARGINS))
    )


def apply_quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    spread: float = 6.0,
    min_group: int = 100,
    min_words: int = 50,
    keep_text: bool = True,
) -> DataFrame:
    """Documents with their counts and the verdicts of :func:`judge`.

    Every text is measured once: the measured rows are written as a table
    under the session's output folder. ``keep_text=False`` leaves the texts out.
    """
    measured = measure(docs, text_col)
    if not keep_text:
        measured = measured.drop(text_col)
    path = f"{new_run_dir(docs.sparkSession, 'quality')}/measured"
    measured.write.parquet(path)
    stored = docs.sparkSession.read.schema(measured.schema).parquet(path)
    return judge(stored, spread, min_group, min_words)
