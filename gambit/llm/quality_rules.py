"""Quality rules: text statistics, fixed limits, and robust multivariate outliers.

Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with five counts over each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of SYMBOLS),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in a window of three that occurs twice or more). Words are what ASCII white space
    separates. Null and empty texts have zeros. Input columns of these names are replaced.
    """
    words = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn(
        "_words", F.expr(r"array_remove(split(_text, '[\\x20\\x09-\\x0D]+'), '')")
    )
    solid = F.col("_text")
    for space in "\t\x0b\f\r\n ":
        solid = F.replace(solid, F.lit(space))
    counted = (
        words.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_solid", solid)
        .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"))
        .withColumn(
            "_windows",
            F.expr("""
                CASE WHEN n_words >= 4
                    THEN transform(sequence(1, size(_words) - 2), i -> xxhash64(_words[i - 1], _words[i], _words[i + 1]))
                    ELSE array() END"""),
        )
        .withColumn("word_chars", F.length("_solid").cast("long"))
        .withColumn("n_symbols", (F.length("_solid") - F.length(F.translate("_solid", SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        # Windows in the order of their hashes, only where any repeats; equal ones are neighbours then.
        .withColumn(
            "_ordered",
            F.expr("""
                CASE WHEN size(array_distinct(_windows)) < size(_windows)
                    THEN sort_array(transform(_windows, (w, i) -> struct(w, i))) END"""),
        )
        .withColumn(
            "_starts",
            F.expr("""
                sort_array(transform(
                    filter(_ordered, (o, k) -> o.w = get(_ordered, k - 1).w OR o.w = get(_ordered, k + 1).w),
                    o -> o.i))"""),
        )
        .withColumn(
            "n_repeat_words",
            F.expr("""
                coalesce(aggregate(_starts, struct(0L AS n, 0 AS upto),
                    (a, s) -> struct(a.n + s + 3 - greatest(s, a.upto) AS n, s + 3 AS upto), a -> a.n), 0L)"""),
        )
    )
    return counted.select(*(c for c in docs.columns if c not in ["text", *STATISTICS]), *STATISTICS)


#: Least spread that each measure counts with, so that groups in which nearly all texts agree
#: don't reject the first one that differs a little. Where most texts repeat nothing, their covariance is zero;
#: the spread of repetition then lets one repeated line pass in a text of 50 words, but not 45 % repeated words in one of 100.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.05, "dup_lines": 0.5, "repetition": 0.07}
#: Words without repeats that each text counts with besides its own, as one repeated line is a large share of a short text.
REPETITION_WORDS = 200
#: Share of a group that the estimate rests on, and the 0.75 quantile of chi-square with 4 degrees of freedom.
CORE_SHARE, CORE_QUANTILE = 0.75, 5.385
#: Squared distance beyond which a text is rejected: the 0.99999 quantile of the same distribution.
CUTOFF = 28.47
#: A group of fewer texts is judged with the other small ones of its language.
LEAST_GROUP = 100
CONCENTRATION_STEPS = 3

_MEASURES = list(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(len(_MEASURES)) for j in range(i + 1)]


def _measures(stats: DataFrame) -> DataFrame:
    """The statistics as ratios on scales where ordinary texts scatter evenly."""
    words = F.greatest("n_words", F.lit(1))
    return (
        stats.withColumn("word_length", F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))))
        .withColumn("symbols", F.log1p(F.col("n_symbols") / words))
        .withColumn("dup_lines", F.log1p(F.col("n_dup_lines") / F.sqrt(words / 100 + 1)))
        .withColumn("repetition", F.sqrt(F.col("n_repeat_words") / (words + REPETITION_WORDS)))
    )


def _distance(x: list[Column], mean: list[Column], factor: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by forward substitution through a Cholesky factor."""
    solved: list[Column] = []
    for i, value in enumerate(x):
        rest = value - mean[i]
        for j, known in enumerate(solved):
            rest = rest - factor[i, j] * known
        solved.append(rest / factor[i, i])
    return sum((s * s for s in solved), F.lit(0.0))


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor of each group's covariance as columns ``l_i_j``."""
    for i, j in _PAIRS:
        value = F.col(f"c_{i}_{j}")
        for k in range(j):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        least = LEAST_SPREAD[_MEASURES[i]] ** 2
        estimates = estimates.withColumn(
            f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(least))) if i == j else value / F.col(f"l_{j}_{j}")
        )
    return estimates.select("lang_group", "source_group", *(f"m_{i}" for i in range(len(_MEASURES))), *(f"l_{i}_{j}" for i, j in _PAIRS))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    factor = {(i, j): F.col(f"l_{i}_{j}") for i, j in _PAIRS}
    mean = [F.col(f"m_{i}") for i in range(len(_MEASURES))]
    joined = rows.join(estimates, ["lang_group", "source_group"])
    return joined.select(*rows.columns, _distance([F.col(m) for m in _MEASURES], mean, factor).alias("distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with its text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``. A text fails the base rules with under 50
    words or if more than half of its words are repeated. Of the others, those whose measures
    lie far from their language and source are rejected: for each such group the mean and
    covariance come from the three quarters of texts that lie closest together (the minimum
    covariance determinant, reached by concentration steps from the medians), so junk can't
    shift them, and the squared Mahalanobis distance is held against a chi-square quantile.

    Groups are only summed up, so a source with a third of all rows is no burden for a task.
    Small groups are judged together within their language. Null languages and sources form
    groups of their own, and null and empty texts fail the base rules. Input columns with the
    names of results are replaced; all others come back unchanged.
    """
    checkpoint_root(docs.sparkSession)
    results = [*STATISTICS, "base_failed", "distance", "kept"]
    others = [c for c in docs.columns if c not in ["text", *results]]
    given = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("document"), "text",
        F.coalesce("lang", F.lit("")).alias("lang_group"), F.coalesce("source", F.lit("")).alias("source_name"),
    )
    stats = text_statistics(given).withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    stats = _measures(stats).checkpoint()
    fit = stats.where("NOT base_failed")
    large = fit.groupBy("lang_group", "source_name").count().where(F.col("count") >= LEAST_GROUP)
    rows = stats.join(large, ["lang_group", "source_name"], "left").withColumn(
        "source_group", F.when(F.col("count").isNull(), "\0small").otherwise(F.col("source_name"))
    )
    fit = rows.where("NOT base_failed").select("lang_group", "source_group", *_MEASURES)

    keys = ["lang_group", "source_group"]
    start = fit.groupBy(*keys).agg(*(F.percentile_approx(m, 0.5).alias(f"m_{i}") for i, m in enumerate(_MEASURES)))
    estimates = _with_factor(start.select("*", *(F.lit(0.0).alias(f"c_{i}_{j}") for i, j in _PAIRS))).checkpoint()
    for _ in range(CONCENTRATION_STEPS):
        measured = _with_distance(fit, estimates)
        core = measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE).alias("edge"))
        closest = measured.join(core, keys).where("distance <= edge")
        sums = closest.groupBy(*keys).agg(
            *(F.avg(m).alias(f"m_{i}") for i, m in enumerate(_MEASURES)),
            *(F.covar_pop(_MEASURES[i], _MEASURES[j]).alias(f"c_{i}_{j}") for i, j in _PAIRS),
        )
        estimates = _with_factor(sums).checkpoint()
    # The core is narrower than its group; its distances are stretched back by their own quantile.
    scale = _with_distance(fit, estimates).groupBy(*keys).agg(
        F.greatest(F.percentile_approx("distance", CORE_SHARE) / CORE_QUANTILE, F.lit(1.0)).alias("scale")
    )
    factor = {(i, j): F.col(f"l_{i}_{j}") for i, j in _PAIRS}
    distance = _distance([F.col(m) for m in _MEASURES], [F.col(f"m_{i}") for i in range(len(_MEASURES))], factor)
    judged = rows.join(estimates.join(scale, keys), keys, "left").withColumn("distance", distance / F.col("scale"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF)).select("document.*", *results)
