"""Quality rules whose thresholds follow the corpus.

Fixed limits ("at most 10 % symbols") suit one language and one kind of site. Here every measure of
a text is compared with the texts of its own language and source: quantile sketches give each
group's median and the spread below it, and a text goes if it lies far above them. What lies above
the median does not count, so junk cannot raise the limit that should remove it. Sketches of small
groups are merged into their language's, and those into one for the corpus, so that every limit rests
on enough texts. The wider groups also bound the limits of the narrower ones, for sources that are
mostly junk. Two fixed rules always hold: a text needs :data:`LEAST_WORDS` words, and at most half
of its words may repeat earlier phrases.

Everything is built from Spark's own expressions. Texts are measured row by row and never shuffled;
only the sketches are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 50
MOST_REPEATED = 0.5
SEPARATORS = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SKETCH_SIZE = 200
LEAST_TEXTS = 100
# The limit of a measure is its median plus this many times the distance from the lower quantile to it.
LOWER_QUANTILE = 0.25
REACH = 15.0
# Least distances from the median to the limit. In most groups the lower half of the texts has no symbols
# or repetitions at all, and a spread of zero would condemn every text that has some.
LEAST_ROOM = {"symbol_share": 0.05, "line_share": 0.3, "repeat_share": 0.25, "capital_share": 0.04}
# A group's limit lies at most this many times as far from a wider group's median as that group's own.
WIDEST = 2.0


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def repeated_words(words: Column) -> Column:
    """Words inside three-word phrases that occur twice or more, first occurrences included.

    The phrases are hashed to 64 bits and sorted with their places, which puts equal ones side by
    side. Each repeated phrase covers the words up to the next repeated phrase, three at most.
    """
    phrases = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - 2),
            lambda i: F.struct(
                F.xxhash64(F.get(h, i - 1), F.get(h, i), F.get(h, i + 1)).alias("phrase"), i.alias("at")
            ),
        ),
    )

    def places(s: Column) -> Column:
        same = lambda x, i: x["phrase"] == F.get(s, i)["phrase"]
        return F.transform(
            F.filter(s, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))),
            lambda x: x["at"],
        )

    covered = let(
        F.sort_array(let(F.sort_array(phrases), places)),
        lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        ),
    )
    return F.when(F.size(words) >= 4, covered).otherwise(F.lit(0).cast("bigint"))


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    with_word = lambda line: F.length(F.translate(line, SPACE_CHARS, "")) > 0
    return let(
        F.struct(
            F.filter(F.split(text, SEPARATORS), lambda w: w != "").alias("words"),
            F.filter(F.split(text, "\n"), with_word).alias("lines"),
        ),
        lambda parts: F.struct(
            F.size(parts["words"]).cast("bigint").alias("n_words"),
            without(SPACE_CHARS).cast("bigint").alias("word_chars"),
            (F.length(text) - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
            (F.size(parts["lines"]) - F.size(F.array_distinct(parts["lines"]))).cast("bigint").alias("n_dup_lines"),
            repeated_words(parts["words"]).alias("n_repeat_words"),
            F.size(parts["lines"]).cast("bigint").alias("n_lines"),
            (F.length(text) - without(CAPITALS)).cast("bigint").alias("n_capitals"),
        ),
    )


def base_failed(m: Column) -> Column:
    """The fixed rules: too few words, or too many of them in repeated phrases."""
    return (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def shares(m: Column) -> dict[str, Column]:
    """The measures that adaptive limits apply to, as shares between 0 and 1."""
    share = lambda part, whole: F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limits per language and source from the columns ``lang``, ``source`` and ``m``.

    Only texts that pass the fixed rules count. Groups, then languages, with fewer than
    ``LEAST_TEXTS`` texts take the limits of the next wider group. No limit is more than halfway from
    the median to 1.
    """
    names = list(LEAST_ROOM)
    sketch = lambda c: F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE))
    groups = (
        measured.where(~base_failed(F.col("m")))
        .select("lang", "source", *[c.alias(n) for n, c in shares(F.col("m")).items()])
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[sketch(n).alias(n) for n in names])
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in names]]
    languages, corpus = groups.groupBy("lang").agg(*merged), groups.agg(*merged)

    def limits(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        def limit(n: str) -> Column:
            middle = F.kll_sketch_get_quantile_double(n, F.lit(0.5))
            lower = F.kll_sketch_get_quantile_double(n, F.lit(LOWER_QUANTILE))
            room = F.greatest(F.lit(LEAST_ROOM[n]), REACH * (middle - lower))
            up_to = lambda distance: F.least(middle + distance, (middle + 1) / 2)
            return F.struct(up_to(room).alias("limit"), up_to(WIDEST * room).alias("widest")).alias(n)

        enough = F.lit(True) if not keys else F.col("n") >= LEAST_TEXTS
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.when(enough, F.struct(*map(limit, names))).alias(name))

    def bounded(n: str) -> Column:
        nearest = F.coalesce("own", "language", "corpus")
        return F.least(nearest[n]["limit"], F.col("language")[n]["widest"], F.col("corpus")[n]["widest"]).alias(n)

    return (
        limits(groups, ["lang", "source"], "own")
        .join(limits(languages, ["lang"], "language"), F.col("own_lang").eqNullSafe(F.col("language_lang")))
        .join(limits(corpus, [], "corpus"))
        .select("own_lang", "own_source", F.struct(*map(bounded, names)).alias("limits"))
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with a boolean ``kept``: within its group's limits and the fixed rules.

    A text of a group in which no text passes the fixed rules has no limits and fails anyway.
    """
    own = measured["lang"].eqNullSafe(limits["own_lang"]) & measured["source"].eqNullSafe(limits["own_source"])
    within = F.lit(True)
    for name, share in shares(F.col("m")).items():
        within = within & (share <= F.col("limits")[name])
    kept = ~base_failed(F.col("m")) & F.coalesce(within, F.lit(True))
    return measured.join(limits, own, "left").withColumn("kept", kept).drop(*limits.columns)


def measure_documents(docs: DataFrame, keep: list[str], text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Columns ``keep`` as the struct ``row``, with ``lang``, ``source`` and the measures ``m``.

    Null languages and sources form groups of their own. Repeated rows and null ids are measured
    like any others, and columns of any name pass through inside ``row``.
    """
    return docs.select(F.struct(*keep).alias("row"), F.col(lang).alias("lang"), F.col(source).alias("source"), measures(F.col(text)).alias("m"))
