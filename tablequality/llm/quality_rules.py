r"""Quality rules whose thresholds follow the data of each language and source.

Every text is measured with a few cheap figures.  Instead of fixed cutoffs, a
quantile sketch (KLL) of each figure is built per language and source; the
sketches of a language's sources are merged into one for the language, which
serves sources with few texts.  A text is rejected when a figure lies far
above what is usual for its group.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Low bits of a sort key that hold the position of a three-word window; the rest holds its hash.
POSITION_BITS = 24
#: Figures compared with the group, and the least distance above the median that counts as unusual.
FIGURES = {"symbol_share": 0.05, "duplicate_line_share": 0.5, "repeat_word_share": 0.3, "mean_word_chars": 2.0}
#: Groups with fewer texts use the thresholds of their language.
LEAST_GROUP = 200
MIDDLE, LOWER = 0.5, 0.25
#: Distances of the lower quartile from the median; on a bell curve, 6.4 standard deviations.
SPREAD = 9.5


def _shared(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Windows are sorted by hash with their position in the low bits, so equal
    windows are neighbours; neighbours are confirmed word by word.
    """
    mask = (1 << POSITION_BITS) - 1

    def window_keys(words: Column) -> Column:
        def key(word: Column, i: Column) -> Column:
            hashed = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
            return F.shiftleft(hashed, POSITION_BITS).bitwiseOR(i.cast("long"))

        return F.sort_array(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), key))

    def covered(keys: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            i, j = (x.bitwiseAND(F.lit(mask)).cast("int") for x in (a, b))
            alike = F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
            for k in range(3):
                alike = alike & (F.get(words, i + k) == F.get(words, j + k))
            return F.coalesce(alike, F.lit(False))

        def found_again(key: Column, i: Column) -> Column:
            near = [same(key, F.get(keys, i + step)) for step in (-1, 1, -2, 2)]
            return near[0] | near[1] | near[2] | near[3]

        starts = F.sort_array(
            F.transform(F.filter(keys, found_again), lambda key: key.bitwiseAND(F.lit(mask)).cast("int"))
        )
        return _shared(
            starts,
            lambda starts: F.aggregate(
                F.transform(starts, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    return _shared(window_keys(words), covered)


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that the rules use to every row.

    Words are runs of characters other than ASCII white space.  Adds
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with
    a word, and those equal to an earlier line) and ``n_repeat_words`` (words
    in three-word windows found twice or more).  A null text has none of them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def figures(words: Column) -> Column:
        return _shared(
            F.array_join(words, ""),
            lambda joined: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(joined).cast("long").alias("word_chars"),
                (F.length(joined) - F.length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        )

    def line_figures(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", _shared(F.array_remove(F.split(text, SPACE), ""), figures))
        .withColumn("_lines", _shared(lines, line_figures))
        .withColumns(
            {
                name: F.col(f"{group}.{name}")
                for group, names in {
                    "_words": ("n_words", "word_chars", "n_symbols"),
                    "_lines": ("n_lines", "n_dup_lines"),
                }.items()
                for name in names
            }
            | {"n_repeat_words": F.col("_words.n_repeat_words")}
        )
        .drop("_words", "_lines")
    )


def _shares(measured: DataFrame) -> DataFrame:
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return measured.withColumns(
        {
            "symbol_share": ratio("n_symbols", "word_chars"),
            "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
            "repeat_word_share": ratio("n_repeat_words", "n_words"),
            "mean_word_chars": ratio("word_chars", "n_words"),
        }
    )


def group_thresholds(measured: DataFrame) -> DataFrame:
    """Upper thresholds of every figure per ``lang`` and ``source``.

    A threshold is the median plus the larger of ``SPREAD`` times its distance
    from the lower quartile and the figure's least distance.  Junk lies above
    what is usual, so it moves neither quantile into its own range while it is
    less than half of a group.  Only texts that pass the base rules are
    sketched.  The result has one row per language and source.
    """
    sketches = (
        measured.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in FIGURES])
    )
    languages = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in FIGURES])

    def threshold(name: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= LEAST_GROUP, F.col(name)).otherwise(F.col(f"lang_{name}"))
        middle, lower = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (MIDDLE, LOWER))
        return (middle + F.greatest(F.lit(SPREAD) * (middle - lower), F.lit(least))).alias(f"most_{name}")

    joined = sketches.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    return joined.select("s.lang", "s.source", *[threshold(name, least) for name, least in FIGURES.items()])


def judge_quality(docs: DataFrame, text_column: str = "text", keep_columns: list[str] | None = None) -> DataFrame:
    """Measure every text, fit thresholds to its language and source, and judge it.

    ``docs`` has ``lang``, ``source`` and the text column.  Returns the columns
    named in ``keep_columns`` (all by default), the counts of
    :func:`measure_texts`, ``base_failed`` (fewer than 50 words, or more than
    half of the words repeated) and ``kept``.  A null language or source is a
    group of its own.  Null and empty texts fail the base rules.  Repeated
    rows are judged each.  Existing columns with the names of new ones are
    replaced.

    Measured rows are written once to the checkpoint folder, because both the
    thresholds and the verdicts need them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = [n for n in (docs.columns if keep_columns is None else keep_columns) if n not in (*counts, "base_failed", "kept")]
    carried = F.struct(*[F.col(f"`{n}`") for n in names]).alias("row")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = (
        _shares(measure_texts(docs.select(carried, "lang", "source", F.col(text_column).alias("_text")), "_text"))
        .withColumn("base_failed", failed)
        .drop("_text", "n_lines")
        .checkpoint()
    )
    thresholds = group_thresholds(measured)
    usual = F.lit(True)
    for name in FIGURES:
        usual = usual & (F.col(name) <= F.coalesce(f"most_{name}", F.lit(float("inf"))))
    same_group = F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source"))
    return (
        measured.alias("m")
        .join(thresholds.alias("t"), same_group, "left")
        .select("m.row.*", *counts, "base_failed", (~F.col("base_failed") & usual).alias("kept"))
    )
